-- Parcel-building links of existing buildings, with the building's unit count.
SELECT l.t_id AS link_id, l.baunit AS parcel_id, b.t_id AS building_id, b.area_construccion,
       (SELECT count(*) FROM lc_unidadconstruccion u WHERE u.lc_construccion = b.t_id) AS units
FROM col_uebaunit l
JOIN lc_construccion b ON b.t_id = l.ue_lc_construccion
WHERE l.baunit IS NOT NULL
