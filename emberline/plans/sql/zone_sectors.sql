-- The convex parts of each fuel polygon's zones: a strip per edge and a triangle per chord, corners anticlockwise.
WITH scaled AS (
    SELECT id, x1, y1, x2, y2,
           [1 - 0.00669438002290 * sin(radians(y)) ** 2 FOR y IN [y1, y2]] AS w,
           radians(6378137) * cos(radians(y1)) / sqrt(w[1]) AS east1,
           radians(6378137) * cos(radians(y2)) / sqrt(w[2]) AS east2,
           radians(6378137) * (1 - 0.00669438002290) / w[1] ** 1.5 AS north1,
           radians(6378137) * (1 - 0.00669438002290) / w[2] ** 1.5 AS north2,
           atan2((y2 - y1) * north1, (x2 - x1) * east1) - pi() / 2 AS normal1,
           atan2((y2 - y1) * north2, (x2 - x1) * east2) - pi() / 2 AS normal2,
           abs(atan2((y3 - y2) * north2, (x3 - x2) * east2) - pi() / 2 - normal2) AS swing,
           CASE WHEN (x2 - x1) * (y3 - y2) >= (y2 - y1) * (x3 - x2)
                THEN least(swing, 2 * pi() - swing) ELSE 0 END AS turn,
           CASE WHEN turn > 1e-9 THEN greatest(1, round(degrees(turn) / 45))::INT ELSE 0 END AS chords
    FROM shape_edges
    WHERE layer = 'polygon' AND id IN (SELECT id_polygon FROM fuel_observations)
), sectors AS (
    SELECT id, x1, y1, east1, north1, normal1, x2, y2, east2, north2, normal2 FROM scaled
    UNION ALL
    SELECT id, x2, y2, east2, north2, normal2 + n * turn / chords,
           x2, y2, east2, north2, normal2 + (n + 1) * turn / chords
    FROM (SELECT *, unnest(range(chords)) AS n FROM scaled)
)
SELECT id, band, x1 AS x_a, y1 AS y_a,
       x1 + metres * cos(normal1) / east1 AS x_b, y1 + metres * sin(normal1) / north1 AS y_b,
       x2 + metres * cos(normal2) / east2 AS x_c, y2 + metres * sin(normal2) / north2 AS y_c,
       x2 AS x_d, y2 AS y_d,
       least(x_a, x_b, x_c, x_d) AS west, greatest(x_a, x_b, x_c, x_d) AS east,
       least(y_a, y_b, y_c, y_d) AS south, greatest(y_a, y_b, y_c, y_d) AS north
FROM sectors CROSS JOIN bands
WHERE metres > 0
