-- Units whose own building key names a building.
SELECT t_id AS unit_id, lc_construccion AS building_id
FROM lc_unidadconstruccion
WHERE lc_construccion IS NOT NULL
