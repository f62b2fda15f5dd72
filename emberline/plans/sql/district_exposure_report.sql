WITH placed AS (
    SELECT id_polygon, housing_class, housing_ha, district_id, province
    FROM housing_classes LEFT JOIN home_districts USING (id_polygon) LEFT JOIN districts USING (district_id)
), report(level, province, district_id) AS (
    SELECT 'district', province, district_id FROM districts
    UNION SELECT 'province', province, NULL FROM districts
    UNION VALUES ('unassigned', NULL, NULL), ('total', NULL, NULL)
)
SELECT report.*, count(id_polygon) AS housing_polygons, coalesce(sum(housing_ha), 0) AS housing_ha,
       count(*) FILTER (housing_class IN ('intermix', 'both')) AS intermix_count,
       coalesce(sum(housing_ha) FILTER (housing_class IN ('intermix', 'both')), 0) AS intermix_ha,
       count(*) FILTER (housing_class IN ('interface', 'both')) AS interface_count,
       coalesce(sum(housing_ha) FILTER (housing_class IN ('interface', 'both')), 0) AS interface_ha
FROM report
LEFT JOIN placed ON CASE level
    WHEN 'district' THEN placed.district_id = report.district_id
    WHEN 'province' THEN placed.district_id IS NOT NULL AND placed.province IS NOT DISTINCT FROM report.province
    WHEN 'unassigned' THEN placed.district_id IS NULL
    ELSE true END
GROUP BY ALL
