WITH revisions AS (
    SELECT 'cover' AS feed, revision_id, id_polygon, revised_at, received_at, is_deleted FROM cover_revisions
    UNION
    SELECT 'outline', revision_id, id_polygon, revised_at, received_at, is_deleted FROM outline_revisions
)
SELECT feed, make_timestamp(epoch_us(revised_at))::DATE AS revised_on, count(*) AS revision_count,
       count(DISTINCT id_polygon) AS polygon_count, count(*) FILTER (is_deleted) AS deletion_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 24 * 3600e6) AS late_count
FROM revisions
GROUP BY ALL
