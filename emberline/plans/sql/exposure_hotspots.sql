WITH cells AS (
    SELECT floor(100 * ((xmin + xmax) / 2))::INT AS cell_x, floor(100 * ((ymin + ymax) / 2))::INT AS cell_y,
           coalesce(sum(exposed_ha), 0) AS ha
    FROM usable_polygons LEFT JOIN band_summary USING (id_polygon)
    GROUP BY ALL
), blocks AS (
    SELECT own.*, count(*) AS w, sum(near.ha) AS block_ha
    FROM cells AS own JOIN cells AS near ON abs(near.cell_x - own.cell_x) <= 1 AND abs(near.cell_y - own.cell_y) <= 1
    GROUP BY ALL
)
SELECT cell_x, cell_y, ha AS exposed_ha, w::INT AS window_cells,
       (block_ha - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS gi_star,
       (gi_star > 1.96) IS TRUE AS is_hotspot
FROM blocks CROSS JOIN (SELECT count(*) AS n, avg(ha) AS m, stddev_pop(ha) AS s FROM cells)
