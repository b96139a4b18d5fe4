-- Each record's existing holding group with its distinct member count.
WITH record AS (
    SELECT 'right' AS kind, t_id, interesado_lc_agrupacioninteresados AS group_id FROM lc_derecho
    UNION ALL
    SELECT 'restriction', t_id, interesado_lc_agrupacioninteresados FROM lc_restriccion
)
SELECT r.kind, r.t_id AS record_id, g.t_id AS group_id, g.tipo AS group_type,
       g.nombre AS group_name,
       CAST((SELECT count(DISTINCT m.interesado_lc_interesado) FROM col_miembros m
             WHERE m.agrupacion = g.t_id) AS INTEGER) AS members
FROM record r
JOIN lc_agrupacioninteresados g ON g.t_id = r.group_id
