SELECT pop_polygon AS id_polygon, any_value(accum_pop_ha) AS exposed_ha,
       count(*) FILTER (band = 1) AS exposure1_cardinality,
       count(*) FILTER (band = 2) AS exposure2_cardinality,
       count(*) FILTER (band = 3) AS exposure3_cardinality,
       coalesce(sum(accum_fuel_ha) FILTER (band = 1), 0) AS exposure1_fuel_ha,
       coalesce(sum(accum_fuel_ha) FILTER (band = 2), 0) AS exposure2_fuel_ha,
       coalesce(sum(accum_fuel_ha) FILTER (band = 3), 0) AS exposure3_fuel_ha
FROM exposure_pairs
GROUP BY ALL
