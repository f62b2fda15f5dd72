WITH winners AS (
    SELECT DISTINCT ON (id_polygon) * FROM cover_revisions ORDER BY revised_at DESC, revision_id DESC
), revised AS (
    SELECT id_polygon, revision_id, unnest(observations) AS observation FROM winners WHERE NOT is_deleted
)
SELECT land_cover.*, NULL::BIGINT AS revision_id FROM land_cover ANTI JOIN winners USING (id_polygon)
UNION ALL
SELECT id_polygon, observation.*, revision_id FROM revised WHERE observation IS NOT NULL
