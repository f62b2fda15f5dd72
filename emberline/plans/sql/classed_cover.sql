SELECT land_cover.*,
       coalesce(list_contains(fuel_cover_ids, id_coberturas), false) AS is_fuel,
       coalesce(list_contains(residential_attr_ids::VARCHAR[], trim(atributos, ' ')), false) AS is_housing
FROM land_cover CROSS JOIN parameters
