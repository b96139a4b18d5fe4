-- Rights and restrictions that name a parcel, with their direct holders.
SELECT 'right' AS kind, t_id AS record_id, unidad AS parcel_id,
       interesado_lc_interesado AS party_id, interesado_lc_agrupacioninteresados AS group_id
FROM lc_derecho WHERE unidad IS NOT NULL
UNION ALL
SELECT 'restriction', t_id, unidad, interesado_lc_interesado, interesado_lc_agrupacioninteresados
FROM lc_restriccion WHERE unidad IS NOT NULL
