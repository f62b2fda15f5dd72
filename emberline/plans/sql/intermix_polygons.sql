SELECT id_polygon, accum_pop_rel_area, accum_pop_ha, accum_fuel_rel_area, accum_fuel_ha, geom
FROM mapped_totals
WHERE is_intermix
