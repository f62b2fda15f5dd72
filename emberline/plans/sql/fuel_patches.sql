WITH RECURSIVE chains(start, id) AS (
    SELECT id, id FROM source_links GROUP BY id HAVING id = min(other_id)
    UNION
    SELECT start, other_id FROM chains JOIN source_links USING (id) WHERE other_id > start
)
SELECT id_polygon, patch_id, count(*) OVER patch AS patch_polygons,
       coalesce(sum(accum_fuel_ha) OVER patch, 0) AS patch_fuel_ha
FROM (SELECT id, min(start) AS patch_id FROM chains GROUP BY id) JOIN mapped_totals USING (id)
WINDOW patch AS (PARTITION BY patch_id)
