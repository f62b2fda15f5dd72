-- Both orders of every two shapes that share a point: edges meet, or a ring starts inside the other shape.
WITH near AS MATERIALIZED (
    SELECT one.layer, one.id, two.layer AS other_layer, two.id AS other_id, two.xmin, two.ymin, two.xmax, two.ymax
    FROM usable_shapes AS one
    JOIN usable_shapes AS two
      ON one.xmin <= two.xmax AND two.xmin <= one.xmax AND one.ymin <= two.ymax AND two.ymin <= one.ymax
    WHERE (one.layer, one.id) != (two.layer, two.id)
), reaching AS MATERIALIZED (
    SELECT e.*, other_layer, other_id
    FROM near JOIN shape_edges AS e USING (layer, id)
    WHERE e.xmin <= near.xmax AND near.xmin <= e.xmax AND e.ymin <= near.ymax AND near.ymin <= e.ymax
), found AS (
    SELECT e.layer, e.id, e.other_layer, e.other_id
    FROM reaching AS e
    JOIN reaching AS f
      ON f.layer = e.other_layer AND f.id = e.other_id AND f.other_layer = e.layer AND f.other_id = e.id
    WHERE e.xmin <= f.xmax AND f.xmin <= e.xmax AND e.ymin <= f.ymax AND f.ymin <= e.ymax
      AND sign((f.x2 - f.x1) * (e.y1 - f.y1) - (f.y2 - f.y1) * (e.x1 - f.x1))
        * sign((f.x2 - f.x1) * (e.y2 - f.y1) - (f.y2 - f.y1) * (e.x2 - f.x1)) <= 0
      AND sign((e.x2 - e.x1) * (f.y1 - e.y1) - (e.y2 - e.y1) * (f.x1 - e.x1))
        * sign((e.x2 - e.x1) * (f.y2 - e.y1) - (e.y2 - e.y1) * (f.x2 - e.x1)) <= 0
    UNION
    SELECT e.layer, e.id, other_layer, other_id
    FROM reaching AS e JOIN shape_edges AS f ON f.layer = other_layer AND f.id = other_id
    WHERE e.starts_ring
      AND sign((f.x2 - f.x1) * (e.y1 - f.y1) - (f.y2 - f.y1) * (e.x1 - f.x1)) = (f.y2 > e.y1)::INT - (f.y1 > e.y1)::INT
    GROUP BY ALL
    HAVING sum((f.y2 > e.y1)::INT - (f.y1 > e.y1)::INT) != 0
)
SELECT * FROM found
UNION SELECT other_layer, other_id, layer, id FROM found
UNION SELECT layer, id, layer, id FROM usable_shapes
