-- The smallest district that holds the centre of each polygon's box.
WITH centres AS (
    SELECT id_polygon, (xmin + xmax) / 2 AS x, (ymin + ymax) / 2 AS y FROM usable_polygons
), compared AS (
    SELECT *, sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) AS side
    FROM centres JOIN shape_edges ON layer = 'district' AND y BETWEEN ymin AND ymax
), holding AS (
    SELECT id_polygon, id FROM compared GROUP BY ALL
    HAVING bool_or(side = 0 AND x BETWEEN xmin AND xmax) OR sum(side) FILTER (side = (y2 > y)::INT - (y1 > y)::INT) != 0
)
SELECT id_polygon, min(id) AS district_id FROM holding GROUP BY ALL
