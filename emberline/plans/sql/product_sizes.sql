WITH contents(product, polygon, ha) AS (
    SELECT 'fuel', id_polygon, ha FROM fuel_observations
    UNION ALL SELECT 'residential', id_polygon, ha FROM residential_observations
    UNION ALL SELECT 'fuelpolygons', id_polygon, accum_fuel_ha FROM mapped_totals WHERE fuel_rows > 0
    UNION ALL SELECT 'residentialpolygons', id_polygon, accum_pop_ha FROM residential_polygons
    UNION ALL SELECT 'interface' || band, pop_polygon, accum_fuel_ha FROM exposure_pairs
    UNION ALL SELECT 'interface', id_polygon, exposed_ha FROM band_summary
), stored(product) AS (
    VALUES ('fuel'), ('residential'), ('fuelpolygons'), ('residentialpolygons'),
           ('interface1'), ('interface2'), ('interface3'), ('interface')
)
SELECT stored.product, count(contents.product) AS row_count, count(DISTINCT polygon) AS polygon_count,
       coalesce(sum(ha), 0) AS total_ha
FROM stored LEFT JOIN contents ON contents.product = stored.product
GROUP BY ALL
