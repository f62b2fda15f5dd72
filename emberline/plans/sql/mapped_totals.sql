SELECT *, accum_fuel_rel_area >= (SELECT interface_min_fuel_area FROM parameters) AS is_source
FROM polygon_totals JOIN usable_polygons USING (id_polygon)
