WITH scanned AS (
    SELECT id, xmin, xmax, unnest(generate_series(floor(ymin * 1000)::INT, floor(ymax * 1000)::INT)) AS cell_y
    FROM usable_polygons
), centres AS (
    SELECT id, cell_y, unnest(generate_series(floor(xmin * 1000)::INT, floor(xmax * 1000)::INT)) AS cell_x FROM scanned
), compared AS (
    SELECT *, (cell_x + 0.5e0) / 1000 AS x, (cell_y + 0.5e0) / 1000 AS y,
           sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) AS side
    FROM centres JOIN shape_edges USING (id)
    WHERE layer = 'polygon' AND y BETWEEN ymin AND ymax
), holding AS (
    SELECT id, cell_x, cell_y FROM compared GROUP BY ALL
    HAVING bool_or(side = 0 AND x BETWEEN xmin AND xmax) OR sum(side) FILTER (side = (y2 > y)::INT - (y1 > y)::INT) != 0
)
SELECT cell_x::INT AS cell_x, cell_y::INT AS cell_y, id_polygon, coalesce(accum_fuel_rel_area, 0) AS fuel_share,
       coalesce(accum_pop_rel_area, 0) AS housing_share, coalesce(prevalent_exposure, 0) AS exposure_class
FROM (SELECT cell_x, cell_y, min(id) AS id_polygon FROM holding GROUP BY ALL)
LEFT JOIN polygon_totals USING (id_polygon)
LEFT JOIN interface USING (id_polygon)
