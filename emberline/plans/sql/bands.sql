SELECT unnest([1, 2, 3]) AS band, unnest([exposure_distance1, exposure_distance2, exposure_distance3]) AS metres
FROM parameters
