SELECT id, other_id
FROM touching_shapes
WHERE layer = 'polygon' AND id IN (SELECT id FROM mapped_totals WHERE is_source)
  AND other_layer = 'polygon' AND other_id IN (SELECT id FROM mapped_totals WHERE is_source)
