SELECT coalesce(cover_family, 'unknown') AS cover_family,
       coalesce(sum(superf_ha) FILTER (edition = 2005), 0) AS ha_2005,
       coalesce(sum(superf_ha) FILTER (edition = 2011), 0) AS ha_2011,
       count(DISTINCT id_polygon) FILTER (edition = 2005) AS polygons_2005,
       count(DISTINCT id_polygon) FILTER (edition = 2011) AS polygons_2011,
       ha_2011 / nullif(ha_2005, 0) AS ha_ratio
FROM (SELECT 2005 AS edition, * FROM land_cover UNION ALL SELECT 2011, * FROM land_cover_2011)
LEFT JOIN cover_codes ON cover_code = id_coberturas
GROUP BY 1
