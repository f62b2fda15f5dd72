-- What each cover revision would make of its polygon.
WITH listed AS (
    SELECT DISTINCT id_polygon, revision_id, revised_at, is_deleted,
           CASE WHEN NOT is_deleted THEN observations END AS kept
    FROM cover_revisions
), classed AS (
    SELECT *, [o.superf_por FOR o IN kept IF o.id_coberturas IN (312, 313, 316, 320)] AS fuel,
           [o.superf_ha FOR o IN kept IF trim(o.atributos, ' ') IN ('21', '22', '23', '24')] AS housing
    FROM listed
)
SELECT id_polygon, revision_id, revised_at, is_deleted, list_sum(fuel) AS fuel_share, list_sum(housing) AS housing_ha,
       (len(housing) > 0 AND fuel_share >= 50) IS TRUE AS is_intermix
FROM classed
