-- Records of lc_restriccion per parcel, with 0/1 counts of existing holders.
SELECT r.unidad AS parcel_id, r.t_id AS record_id, r.tipo, r.descripcion,
       CAST(CASE WHEN p.t_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS parties,
       CAST(CASE WHEN g.t_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS groups
FROM lc_restriccion r
LEFT JOIN lc_interesado p ON p.t_id = r.interesado_lc_interesado
LEFT JOIN lc_agrupacioninteresados g ON g.t_id = r.interesado_lc_agrupacioninteresados
WHERE r.unidad IS NOT NULL
