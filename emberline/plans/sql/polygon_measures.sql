-- Simpson's rule along every edge, on the GRS80 ellipsoid.
WITH sampled AS (
    SELECT *, min(xmin) OVER (PARTITION BY id) AS west, radians(y1 + t * (y2 - y1)) AS lat,
           1 - 0.00669438002290 * sin(lat) ** 2 AS w,
           radians(6378137) * cos(lat) / sqrt(w) AS east, radians(6378137) * (1 - 0.00669438002290) / w ** 1.5 AS north
    FROM shape_edges CROSS JOIN (VALUES (0e0, 1 / 6), (0.5e0, 4 / 6), (1e0, 1 / 6)) AS simpson(t, weight)
    WHERE layer = 'polygon'
)
SELECT id AS id_polygon,
       greatest(0, sum(weight * (x1 - west + t * (x2 - x1)) * east * (y2 - y1) * north)) AS area_m2,
       sum(weight * sqrt(((x2 - x1) * east) ** 2 + ((y2 - y1) * north) ** 2)) AS perimeter_m,
       4 * pi() * area_m2 / nullif(perimeter_m, 0) ** 2 AS isoperimetric_quotient
FROM sampled
GROUP BY id
