-- Older-model holder rule: the existing group, else the existing party, else none.
WITH record AS (
    SELECT 'right' AS kind, t_id, interesado_lc_interesado AS party_id,
           interesado_lc_agrupacioninteresados AS group_id FROM lc_derecho
    UNION ALL
    SELECT 'restriction', t_id, interesado_lc_interesado, interesado_lc_agrupacioninteresados
    FROM lc_restriccion
)
SELECT r.kind, r.t_id AS record_id,
       CASE WHEN g.t_id IS NOT NULL THEN 'group' ELSE 'party' END AS holder,
       coalesce(g.t_id, p.t_id) AS holder_id
FROM record r
LEFT JOIN lc_agrupacioninteresados g ON g.t_id = r.group_id
LEFT JOIN lc_interesado p ON p.t_id = r.party_id
