SELECT id AS id_polygon, checked.status,
       len(sound.geom.pieces)::INT AS piece_count, len(sound.rings)::INT AS ring_count,
       len(sound.points)::INT AS point_count,
       xmin, ymin, xmax, ymax
FROM checked_shapes AS checked
LEFT JOIN usable_shapes AS sound USING (layer, id)
WHERE layer = 'polygon'
