SELECT id_polygon,
    (SELECT count(*) FROM residential_observations o WHERE o.id_polygon = home.id_polygon) AS housing_rows,
    (SELECT count(*) FROM fuel_observations o WHERE o.id_polygon = home.id_polygon) AS fuel_rows,
    (SELECT count(*) FROM intermix o WHERE o.id_polygon = home.id_polygon) AS intermix_rows,
    (SELECT count(*) FROM exposure_pairs WHERE band = 1 AND pop_polygon = id_polygon) AS pairs1,
    (SELECT count(*) FROM exposure_pairs WHERE band = 2 AND pop_polygon = id_polygon) AS pairs2,
    (SELECT count(*) FROM exposure_pairs WHERE band = 3 AND pop_polygon = id_polygon) AS pairs3,
    coalesce(exposure3_fuel_ha, 0) AS source_fuel_ha, prevalent_exposure
FROM residential_polygons home LEFT JOIN interface USING (id_polygon)
