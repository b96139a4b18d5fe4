-- Per table: rows read, distinct rows with a key loaded, the rest set aside.
SELECT 'lc_terreno' AS "table", (SELECT count(*) FROM lc_terreno) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_terreno WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM lc_terreno) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_terreno WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'lc_predio' AS "table", (SELECT count(*) FROM lc_predio) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_predio WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM lc_predio) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_predio WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'col_uebaunit' AS "table", (SELECT count(*) FROM col_uebaunit) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM col_uebaunit WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM col_uebaunit) - (SELECT count(*) FROM (SELECT DISTINCT * FROM col_uebaunit WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'lc_construccion' AS "table", (SELECT count(*) FROM lc_construccion) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_construccion WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM lc_construccion) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_construccion WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'lc_unidadconstruccion' AS "table", (SELECT count(*) FROM lc_unidadconstruccion) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_unidadconstruccion WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM lc_unidadconstruccion) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_unidadconstruccion WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'extdireccion' AS "table", (SELECT count(*) FROM extdireccion) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM extdireccion WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM extdireccion) - (SELECT count(*) FROM (SELECT DISTINCT * FROM extdireccion WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'lc_interesado' AS "table", (SELECT count(*) FROM lc_interesado) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_interesado WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM lc_interesado) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_interesado WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'lc_agrupacioninteresados' AS "table", (SELECT count(*) FROM lc_agrupacioninteresados) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_agrupacioninteresados WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM lc_agrupacioninteresados) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_agrupacioninteresados WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'col_miembros' AS "table", (SELECT count(*) FROM col_miembros) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM col_miembros WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM col_miembros) - (SELECT count(*) FROM (SELECT DISTINCT * FROM col_miembros WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'lc_derecho' AS "table", (SELECT count(*) FROM lc_derecho) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_derecho WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM lc_derecho) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_derecho WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'lc_restriccion' AS "table", (SELECT count(*) FROM lc_restriccion) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_restriccion WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM lc_restriccion) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_restriccion WHERE t_id IS NOT NULL)) AS quarantined
UNION ALL
SELECT 'lc_puntolevantamiento' AS "table", (SELECT count(*) FROM lc_puntolevantamiento) AS read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_puntolevantamiento WHERE t_id IS NOT NULL)) AS loaded,
       (SELECT count(*) FROM lc_puntolevantamiento) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lc_puntolevantamiento WHERE t_id IS NOT NULL)) AS quarantined
