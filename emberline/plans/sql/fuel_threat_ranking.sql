WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY band, pop_polygon) = 1 AS is_sole FROM exposure_pairs
), grouped AS (
    SELECT fuel_polygon,
           count(*) FILTER (band = 3) AS housing_polygons,
           coalesce(sum(accum_pop_ha) FILTER (band = 3), 0) AS housing_ha,
           count(*) FILTER (band = 3 AND is_sole) AS sole_polygons,
           coalesce(sum(accum_pop_ha) FILTER (band = 3 AND is_sole), 0) AS sole_ha,
           count(*) FILTER (band = 1) AS close_polygons
    FROM marked
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY round(housing_ha, 6) DESC) AS threat_rank FROM grouped WHERE housing_polygons > 0
