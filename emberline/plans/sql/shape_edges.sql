-- Every edge, from point 1 to point 2 with the land on its left, and the point 3 that follows it.
WITH piece AS (
    SELECT layer, id, unnest(geom.pieces) AS rings FROM usable_shapes
), stored AS (
    SELECT layer, id, unnest(rings) AS r, generate_subscripts(rings, 1) = 1 AS is_shell FROM piece
), directed AS (
    SELECT layer, id, [r[n] FOR n IN range(1, len(r)) IF r[n] != r[n + 1]] AS corners,
           list_sum([(r[n].x - r[n + 1].x) * (r[n].y - r[1].y + (r[n + 1].y - r[1].y))
                     FOR n IN range(1, len(r))]) AS area,
           CASE WHEN (area >= 0) = is_shell THEN corners ELSE list_reverse(corners) END AS v
    FROM stored
), ends AS (
    SELECT layer, id, generate_subscripts(v, 1) = 1 AS starts_ring,
           unnest(v) AS p1, unnest(v[2:] || v[:1]) AS p2, unnest(v[3:] || v[:2]) AS p3
    FROM directed
)
SELECT layer, id, starts_ring, p1.x AS x1, p1.y AS y1, p2.x AS x2, p2.y AS y2, p3.x AS x3, p3.y AS y3,
       least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
FROM ends
