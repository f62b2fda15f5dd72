SELECT band, fuel_polygon, pop_polygon, wild.accum_fuel_ha, home.accum_pop_ha
FROM zone_contacts
JOIN mapped_totals AS wild ON wild.id_polygon = fuel_polygon
JOIN mapped_totals AS home ON home.id_polygon = pop_polygon
WHERE wild.is_source
