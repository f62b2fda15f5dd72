SELECT id_polygon,
       CASE WHEN is_intermix AND prevalent_exposure IS NOT NULL THEN 'both'
            WHEN is_intermix THEN 'intermix'
            WHEN prevalent_exposure IS NOT NULL THEN 'interface'
            ELSE 'neither' END AS housing_class,
       prevalent_exposure, accum_pop_ha AS housing_ha, coalesce(accum_fuel_rel_area, 0) AS fuel_share
FROM mapped_totals LEFT JOIN interface USING (id_polygon)
WHERE housing_rows > 0
