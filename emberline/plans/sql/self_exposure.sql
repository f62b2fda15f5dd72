SELECT id_polygon, is_source IS TRUE AS selfexposed
FROM mapped_totals
WHERE id_polygon IN (SELECT pop_polygon FROM exposure_pairs)
