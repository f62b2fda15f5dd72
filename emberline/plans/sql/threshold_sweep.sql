WITH judged AS (
    SELECT min_fuel_share, home.accum_pop_ha AS ha, home.accum_fuel_rel_area >= min_fuel_share AS is_mixed,
           EXISTS (SELECT 1 FROM zone_contacts JOIN polygon_totals AS wild ON wild.id_polygon = fuel_polygon
                   WHERE band = 3 AND pop_polygon = home.id_polygon
                     AND wild.accum_fuel_rel_area >= min_fuel_share) AS is_exposed
    FROM range(5, 101, 5) AS shares(min_fuel_share)
    LEFT JOIN mapped_totals AS home ON housing_rows > 0
)
SELECT min_fuel_share::INT AS min_fuel_share,
       count(*) FILTER (is_mixed) AS intermix_count, coalesce(sum(ha) FILTER (is_mixed), 0) AS intermix_ha,
       count(*) FILTER (is_exposed) AS interface_count, coalesce(sum(ha) FILTER (is_exposed), 0) AS interface_ha
FROM judged
GROUP BY ALL
