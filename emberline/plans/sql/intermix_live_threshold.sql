SELECT id_polygon, accum_pop_rel_area, accum_pop_ha, accum_fuel_rel_area, accum_fuel_ha
FROM mapped_totals
WHERE housing_rows > 0 AND accum_fuel_rel_area >= 65
