SELECT id_polygon,
       home.category AS pop_type, home.rel_area AS pop_rel_area, home.ha AS pop_ha,
       accum_pop_rel_area, accum_pop_ha,
       stand.category AS fuel_type, stand.rel_area AS fuel_rel_area, stand.ha AS fuel_ha,
       accum_fuel_rel_area, accum_fuel_ha
FROM polygon_totals
JOIN residential_observations AS home USING (id_polygon)
JOIN fuel_observations AS stand USING (id_polygon)
WHERE is_intermix
