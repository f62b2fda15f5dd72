SELECT id_polygon, id_coberturas AS category, superf_por AS rel_area, superf_ha AS ha
FROM classed_cover
WHERE is_fuel
