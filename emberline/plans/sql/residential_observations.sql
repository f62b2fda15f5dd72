SELECT id_polygon, try_cast(atributos AS SMALLINT) AS category, superf_por AS rel_area, superf_ha AS ha
FROM classed_cover
WHERE is_housing
