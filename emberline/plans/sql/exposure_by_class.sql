SELECT prevalent_exposure, count(*) AS polygon_count, count(*) FILTER (is_intermix) AS intermix_count,
       count(*) FILTER (selfexposed) AS selfexposed_count, sum(exposed_ha) AS exposed_ha,
       avg(isoperimetric_quotient) AS mean_quotient
FROM interface JOIN polygon_totals USING (id_polygon)
GROUP BY ALL
