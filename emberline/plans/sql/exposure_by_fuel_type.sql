WITH grouped AS (
    SELECT pop_polygon AS id_polygon, category AS fuel_type, count(DISTINCT fuel_polygon) AS source_count,
           coalesce(sum(ha), 0) AS fuel_ha
    FROM exposure_pairs JOIN fuel_observations ON fuel_observations.id_polygon = fuel_polygon
    WHERE band = 3
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY id_polygon ORDER BY round(fuel_ha, 6) DESC, fuel_type) = 1 AS is_dominant
FROM grouped
