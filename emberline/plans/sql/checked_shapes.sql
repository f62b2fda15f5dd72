-- The outlines of polygons and districts alike, with their status.
WITH delivered AS (
    SELECT 'polygon' AS layer, id_polygon AS id, geom FROM land_polygons
    UNION ALL
    SELECT 'district', district_id, geom FROM districts
)
SELECT *, flatten(geom.pieces) AS rings, flatten(rings) AS points,
       CASE WHEN coalesce(len(geom.pieces), 0) = 0 THEN 'missing'
            WHEN geom.srid IS DISTINCT FROM 4258 THEN 'wrong_srid'
            WHEN list_bool_or([(abs(p.x) <= 180 AND abs(p.y) <= 90) IS NOT TRUE FOR p IN points]) THEN 'bad_coordinate'
            WHEN list_bool_or([coalesce(len(piece), 0) = 0 FOR piece IN geom.pieces])
              OR list_bool_or([(r[1] = r[-1] AND list_unique(r) > 2) IS NOT TRUE FOR r IN rings]) THEN 'bad_ring'
            ELSE 'ok' END AS status
FROM delivered
