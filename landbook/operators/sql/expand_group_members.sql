-- Distinct members of every group that holds a right or restriction.
WITH held AS (
    SELECT interesado_lc_agrupacioninteresados AS group_id FROM lc_derecho
    UNION
    SELECT interesado_lc_agrupacioninteresados FROM lc_restriccion
)
SELECT DISTINCT h.group_id, m.interesado_lc_interesado AS party_id
FROM held h
LEFT JOIN col_miembros m ON m.agrupacion = h.group_id
WHERE h.group_id IS NOT NULL
