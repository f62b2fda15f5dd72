WITH shares AS (
    SELECT edition, id_polygon,
           coalesce(sum(superf_por) FILTER (id_coberturas IN (312, 313, 316, 320)), 0) AS fuel,
           coalesce(sum(superf_por) FILTER (trim(atributos, ' ') IN ('21', '22', '23', '24')), 0) AS housing
    FROM (SELECT 2005 AS edition, * FROM land_cover UNION ALL SELECT 2011, * FROM land_cover_2011)
    WHERE id_polygon IS NOT NULL
    GROUP BY ALL
)
SELECT id_polygon,
       CASE WHEN earlier.edition IS NULL THEN 'added'
            WHEN later.edition IS NULL THEN 'retired' ELSE 'changed' END AS change_type,
       earlier.fuel AS fuel_2005, earlier.housing AS housing_2005,
       later.fuel AS fuel_2011, later.housing AS housing_2011
FROM (SELECT * FROM shares WHERE edition = 2005) AS earlier
FULL JOIN (SELECT * FROM shares WHERE edition = 2011) AS later USING (id_polygon)
WHERE (abs(later.fuel - earlier.fuel) <= 0.001 AND abs(later.housing - earlier.housing) <= 0.001) IS NOT TRUE
