WITH audited AS (
    SELECT id_polygon, count(*) AS observations, count(*) - count(DISTINCT observation) AS repeats,
           count(*) - count(cover_code) AS unlisted,
           count(*) FILTER ((superf_por BETWEEN 0 AND 100 AND superf_ha >= 0) IS NOT TRUE) AS bad,
           sum(superf_por) AS share_total
    FROM land_cover AS observation LEFT JOIN cover_codes ON cover_code = id_coberturas
    GROUP BY id_polygon
)
SELECT id_polygon, land_polygons.id_polygon IS NOT NULL AS has_polygon_row,
       coalesce(observations, 0) AS observation_count, coalesce(repeats, 0) AS repeated_rows,
       coalesce(unlisted, 0) AS unknown_codes, coalesce(bad, 0) AS bad_numbers,
       share_total, (share_total BETWEEN 99.5 AND 100.5) IS TRUE AS shares_complete
FROM audited FULL JOIN land_polygons USING (id_polygon)
