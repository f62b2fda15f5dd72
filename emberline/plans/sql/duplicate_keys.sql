WITH counted(table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'land_polygons', id_polygon, count(*), count(DISTINCT t)
    FROM land_polygons AS t GROUP BY 2
    UNION ALL SELECT 'land_polygons_2011', id_polygon, count(*), count(DISTINCT t)
    FROM land_polygons_2011 AS t GROUP BY 2
    UNION ALL SELECT 'cover_revisions', revision_id, count(*), count(DISTINCT t)
    FROM cover_revisions AS t GROUP BY 2
    UNION ALL SELECT 'outline_revisions', revision_id, count(*), count(DISTINCT t)
    FROM outline_revisions AS t GROUP BY 2
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND row_count > 1
