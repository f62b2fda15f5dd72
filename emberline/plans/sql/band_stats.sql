SELECT band, pop_polygon AS id_polygon, any_value(accum_pop_ha) AS exposed_ha,
       count(*) AS cardinality, sum(accum_fuel_ha) AS fuel_ha
FROM exposure_pairs
GROUP BY ALL
