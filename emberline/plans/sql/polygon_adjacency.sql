SELECT id AS polygon_a, other_id AS polygon_b, one.area_code != two.area_code AS crosses_areas
FROM touching_shapes
JOIN land_polygons AS one ON one.id_polygon = id
JOIN land_polygons AS two ON two.id_polygon = other_id
WHERE layer = 'polygon' AND other_layer = 'polygon' AND id < other_id
