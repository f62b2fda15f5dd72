WITH near AS (
    SELECT DISTINCT pop_polygon AS id_polygon, patch_id, patch_polygons, patch_fuel_ha
    FROM exposure_pairs JOIN fuel_patches ON fuel_patches.id_polygon = fuel_polygon
    WHERE band = 3
)
SELECT id_polygon, count(*) AS patch_count, sum(patch_polygons)::BIGINT AS connected_polygons,
       sum(patch_fuel_ha) AS connected_fuel_ha,
       first(patch_id ORDER BY round(patch_fuel_ha, 6) DESC, patch_id) AS largest_patch,
       any_value(exposure3_fuel_ha) AS direct_fuel_ha
FROM near JOIN band_summary USING (id_polygon)
GROUP BY id_polygon
