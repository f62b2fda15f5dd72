WITH grouped AS (
    SELECT category, coalesce(prevalent_exposure, 0) AS exposure_class, attribute_name, count(*) AS observation_count,
           count(DISTINCT id_polygon) AS polygon_count, coalesce(sum(ha), 0) AS housing_ha
    FROM residential_observations
    JOIN housing_classes USING (id_polygon)
    LEFT JOIN attribute_codes ON attribute_code = category
    GROUP BY ALL
)
SELECT *, housing_ha / nullif(sum(housing_ha) OVER (PARTITION BY category), 0) AS share_of_category FROM grouped
