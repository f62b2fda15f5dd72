SELECT id_polygon, geom, accum_pop_rel_area, accum_pop_ha FROM mapped_totals WHERE housing_rows > 0
