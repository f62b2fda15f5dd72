SELECT area_code,
       row_number() OVER (PARTITION BY area_code ORDER BY prevalent_exposure, round(exposure3_fuel_ha, 6) DESC,
                          round(exposed_ha, 6) DESC NULLS LAST, id_polygon)::INT AS place,
       id_polygon, prevalent_exposure, exposure3_fuel_ha, exposed_ha
FROM interface JOIN land_polygons USING (id_polygon)
QUALIFY place <= 10
