WITH states AS (
    SELECT id_polygon, revised_at AS since, arg_max(is_intermix, revision_id) AS holds FROM revision_states GROUP BY ALL
    UNION ALL
    SELECT id_polygon, NULL, is_intermix FROM polygon_totals
), changes AS (
    SELECT * FROM states QUALIFY holds != lag(holds, 1, false) OVER (PARTITION BY id_polygon ORDER BY since NULLS FIRST)
)
SELECT id_polygon, sum(holds::INT) OVER in_order::INT AS period_no,
       since AS valid_from, lead(since) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY id_polygon ORDER BY since NULLS FIRST)
QUALIFY holds
