WITH marked AS (
    SELECT *, NOT is_housing AND regexp_matches(atributos, '(^|,)[ \t\n]*2[1-4][ \t\n]*(,|$)') AS is_missed
    FROM classed_cover
    WHERE id_polygon IS NOT NULL
)
SELECT id_polygon, count(*) FILTER (is_missed) AS missed_rows, sum(superf_ha) FILTER (is_missed) AS missed_ha,
       count(*) FILTER (is_housing) AS housing_rows,
       (housing_rows = 0 AND sum(superf_por) FILTER (is_fuel) >= 50) IS TRUE AS would_join_intermix
FROM marked
GROUP BY id_polygon
HAVING missed_rows > 0
