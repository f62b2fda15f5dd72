SELECT id AS id_polygon, * FROM usable_shapes WHERE layer = 'polygon'
