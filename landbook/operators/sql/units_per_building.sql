-- Units with a building key, fields as stored.
SELECT lc_construccion AS building_id, t_id AS unit_id, total_pisos, total_habitaciones,
       total_banios, total_locales, area_construida, uso
FROM lc_unidadconstruccion
WHERE lc_construccion IS NOT NULL
