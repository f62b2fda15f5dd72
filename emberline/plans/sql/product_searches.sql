SELECT 'much_fuel' AS search_name, id_polygon, NULL::SMALLINT AS category, prevalent_exposure, exposed_ha AS ha
FROM interface WHERE prevalent_exposure = 1 AND exposure1_fuel_ha > 50
UNION ALL SELECT 'surrounded', id_polygon, NULL, prevalent_exposure, exposed_ha
FROM interface WHERE exposure3_cardinality >= 5 AND exposed_ha >= 1
UNION ALL SELECT 'ragged', id_polygon, NULL, prevalent_exposure, exposed_ha
FROM interface WHERE isoperimetric_quotient < 0.3
UNION ALL SELECT 'large_stands', id_polygon, category, NULL, ha
FROM fuel_observations WHERE category = 316 AND ha >= 5
UNION ALL SELECT 'flats', id_polygon, category, NULL, ha
FROM residential_observations WHERE category IN (21, 22) AND rel_area >= 60
UNION ALL SELECT 'almost_source', id, NULL, NULL, accum_fuel_ha
FROM mapped_totals WHERE accum_fuel_rel_area >= 70 AND accum_fuel_rel_area < 75
UNION ALL SELECT 'built_up', id_polygon, NULL, NULL, accum_pop_ha
FROM residential_polygons WHERE accum_pop_rel_area >= 90
