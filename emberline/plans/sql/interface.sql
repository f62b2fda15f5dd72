SELECT (SELECT min(band) FROM exposure_pairs WHERE pop_polygon = id_polygon) AS prevalent_exposure,
       isoperimetric_quotient, band_summary.*, selfexposed
FROM band_summary
JOIN polygon_measures USING (id_polygon)
JOIN self_exposure USING (id_polygon)
