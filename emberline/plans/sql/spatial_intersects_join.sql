SELECT district_id, other_id AS id_polygon, district_name
FROM touching_shapes JOIN districts ON district_id = id
WHERE layer = 'district' AND other_layer = 'polygon'
