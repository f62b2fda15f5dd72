-- The standard parameters.
SELECT [312, 313, 316, 320] AS fuel_cover_ids, [21, 22, 23, 24] AS residential_attr_ids,
       50 AS intermix_min_fuel_area,
       10 AS exposure_distance1, 30 AS exposure_distance2, 100 AS exposure_distance3,
       75 AS interface_min_fuel_area
