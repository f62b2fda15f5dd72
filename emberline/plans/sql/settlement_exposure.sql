WITH RECURSIVE links AS (
    SELECT id, other_id
    FROM touching_shapes
    WHERE layer = 'polygon' AND id IN (SELECT id_polygon FROM housing_classes)
      AND other_layer = 'polygon' AND other_id IN (SELECT id_polygon FROM housing_classes)
), chains(start, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other_id)
    UNION
    SELECT start, other_id FROM chains JOIN links USING (id) WHERE other_id > start
), members AS (
    SELECT id AS id_polygon, min(start) AS settlement_id FROM chains GROUP BY id
), threats AS (
    SELECT settlement_id, count(*) AS threat_count, sum(accum_fuel_ha) AS threat_ha
    FROM (SELECT DISTINCT settlement_id, fuel_polygon, accum_fuel_ha
          FROM members JOIN exposure_pairs ON pop_polygon = id_polygon AND band = 3)
    GROUP BY settlement_id
)
SELECT settlement_id, count(*) AS polygon_count, coalesce(sum(housing_ha), 0) AS housing_ha,
       count(prevalent_exposure) AS exposed_polygons,
       coalesce(sum(housing_ha) FILTER (prevalent_exposure IS NOT NULL), 0) AS exposed_ha,
       coalesce(any_value(threat_count), 0) AS source_count, coalesce(any_value(threat_ha), 0) AS fuel_ha,
       min(prevalent_exposure) AS worst_exposure
FROM members JOIN housing_classes USING (id_polygon) LEFT JOIN threats USING (settlement_id)
GROUP BY settlement_id
