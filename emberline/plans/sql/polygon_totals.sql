SELECT id_polygon,
       count(*) FILTER (is_housing) AS housing_rows,
       count(*) FILTER (is_fuel) AS fuel_rows,
       sum(superf_por) FILTER (is_housing) AS accum_pop_rel_area,
       sum(superf_ha) FILTER (is_housing) AS accum_pop_ha,
       sum(superf_por) FILTER (is_fuel) AS accum_fuel_rel_area,
       sum(superf_ha) FILTER (is_fuel) AS accum_fuel_ha,
       (housing_rows > 0
        AND accum_fuel_rel_area >= (SELECT intermix_min_fuel_area FROM parameters)) IS TRUE AS is_intermix
FROM classed_cover
WHERE id_polygon IS NOT NULL AND (is_housing OR is_fuel)
GROUP BY id_polygon
