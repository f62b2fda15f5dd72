WITH declared AS (
    SELECT id_polygon, sum(superf_ha) AS declared_ha, count(*) - count(superf_ha) AS unmeasured
    FROM land_cover GROUP BY ALL
)
SELECT id_polygon, area_m2 / 10000 AS outline_ha, declared_ha, coalesce(unmeasured, 0) AS unmeasured_rows,
       declared_ha / nullif(outline_ha, 0) AS declared_ratio
FROM polygon_measures LEFT JOIN declared USING (id_polygon)
