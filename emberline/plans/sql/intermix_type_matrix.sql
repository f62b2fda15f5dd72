WITH paired AS (
    SELECT id_polygon, pop_type, fuel_type, count(*) AS pairs FROM intermix GROUP BY ALL
)
SELECT pop_type, fuel_type, count(*) AS polygon_count, sum(pairs)::BIGINT AS pair_count,
       sum((SELECT sum(ha) FROM residential_observations
            WHERE id_polygon = paired.id_polygon AND category = pop_type)) AS pop_ha,
       sum((SELECT sum(ha) FROM fuel_observations
            WHERE id_polygon = paired.id_polygon AND category = fuel_type)) AS fuel_ha
FROM paired
GROUP BY pop_type, fuel_type
