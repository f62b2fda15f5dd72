SELECT *,
       sum(rel_area) FILTER (id_polygon IS NOT NULL) OVER polygon AS accum_fuel_rel_area,
       sum(ha) FILTER (id_polygon IS NOT NULL) OVER polygon AS accum_fuel_ha
FROM fuel_observations
WINDOW polygon AS (PARTITION BY id_polygon)
