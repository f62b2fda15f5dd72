-- Each band in which a fuel polygon's zone meets a housing polygon: they touch, or no line parts a sector from an edge.
WITH near AS MATERIALIZED (
    SELECT zone_sectors.*, home.id AS pop_polygon
    FROM zone_sectors
    JOIN mapped_totals AS home ON west <= xmax AND xmin <= east AND south <= ymax AND ymin <= north
    WHERE housing_rows > 0
)
SELECT band, near.id AS fuel_polygon, pop_polygon
FROM near JOIN shape_edges AS e ON e.layer = 'polygon' AND e.id = pop_polygon
WHERE west <= xmax AND xmin <= east AND south <= ymax AND ymin <= north
  AND ((x_b - x_a) * (y1 - y_a) >= (y_b - y_a) * (x1 - x_a) OR (x_b - x_a) * (y2 - y_a) >= (y_b - y_a) * (x2 - x_a))
  AND ((x_c - x_b) * (y1 - y_b) >= (y_c - y_b) * (x1 - x_b) OR (x_c - x_b) * (y2 - y_b) >= (y_c - y_b) * (x2 - x_b))
  AND ((x_d - x_c) * (y1 - y_c) >= (y_d - y_c) * (x1 - x_c) OR (x_d - x_c) * (y2 - y_c) >= (y_d - y_c) * (x2 - x_c))
  AND ((x_a - x_d) * (y1 - y_d) >= (y_a - y_d) * (x1 - x_d) OR (x_a - x_d) * (y2 - y_d) >= (y_a - y_d) * (x2 - x_d))
  AND abs(sign((x2 - x1) * (y_a - y1) - (y2 - y1) * (x_a - x1))
        + sign((x2 - x1) * (y_b - y1) - (y2 - y1) * (x_b - x1))
        + sign((x2 - x1) * (y_c - y1) - (y2 - y1) * (x_c - x1))
        + sign((x2 - x1) * (y_d - y1) - (y2 - y1) * (x_d - x1))) < 4
UNION
SELECT band, id, other_id
FROM touching_shapes CROSS JOIN bands
WHERE layer = 'polygon' AND id IN (SELECT id_polygon FROM fuel_observations)
  AND other_layer = 'polygon' AND other_id IN (SELECT id_polygon FROM residential_observations)
