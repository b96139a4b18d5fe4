-- Non-null and dangling values of every foreign-key column.
SELECT 'col_uebaunit' AS "table", 'baunit' AS "column", count(baunit) AS checked,
       count(baunit) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_predio r WHERE r.t_id = x.baunit)) AS dangling
FROM col_uebaunit x
UNION ALL
SELECT 'col_uebaunit' AS "table", 'ue_lc_terreno' AS "column", count(ue_lc_terreno) AS checked,
       count(ue_lc_terreno) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_terreno r WHERE r.t_id = x.ue_lc_terreno)) AS dangling
FROM col_uebaunit x
UNION ALL
SELECT 'col_uebaunit' AS "table", 'ue_lc_construccion' AS "column", count(ue_lc_construccion) AS checked,
       count(ue_lc_construccion) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_construccion r WHERE r.t_id = x.ue_lc_construccion)) AS dangling
FROM col_uebaunit x
UNION ALL
SELECT 'col_uebaunit' AS "table", 'ue_lc_unidadconstruccion' AS "column", count(ue_lc_unidadconstruccion) AS checked,
       count(ue_lc_unidadconstruccion) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_unidadconstruccion r WHERE r.t_id = x.ue_lc_unidadconstruccion)) AS dangling
FROM col_uebaunit x
UNION ALL
SELECT 'lc_unidadconstruccion' AS "table", 'lc_construccion' AS "column", count(lc_construccion) AS checked,
       count(lc_construccion) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_construccion r WHERE r.t_id = x.lc_construccion)) AS dangling
FROM lc_unidadconstruccion x
UNION ALL
SELECT 'extdireccion' AS "table", 'lc_terreno_ext_direccion_id' AS "column", count(lc_terreno_ext_direccion_id) AS checked,
       count(lc_terreno_ext_direccion_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_terreno r WHERE r.t_id = x.lc_terreno_ext_direccion_id)) AS dangling
FROM extdireccion x
UNION ALL
SELECT 'extdireccion' AS "table", 'lc_construccion_ext_direccion_id' AS "column", count(lc_construccion_ext_direccion_id) AS checked,
       count(lc_construccion_ext_direccion_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_construccion r WHERE r.t_id = x.lc_construccion_ext_direccion_id)) AS dangling
FROM extdireccion x
UNION ALL
SELECT 'extdireccion' AS "table", 'lc_unidadconstruccion_ext_direccion_id' AS "column", count(lc_unidadconstruccion_ext_direccion_id) AS checked,
       count(lc_unidadconstruccion_ext_direccion_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_unidadconstruccion r WHERE r.t_id = x.lc_unidadconstruccion_ext_direccion_id)) AS dangling
FROM extdireccion x
UNION ALL
SELECT 'col_miembros' AS "table", 'agrupacion' AS "column", count(agrupacion) AS checked,
       count(agrupacion) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_agrupacioninteresados r WHERE r.t_id = x.agrupacion)) AS dangling
FROM col_miembros x
UNION ALL
SELECT 'col_miembros' AS "table", 'interesado_lc_interesado' AS "column", count(interesado_lc_interesado) AS checked,
       count(interesado_lc_interesado) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_interesado r WHERE r.t_id = x.interesado_lc_interesado)) AS dangling
FROM col_miembros x
UNION ALL
SELECT 'lc_derecho' AS "table", 'unidad' AS "column", count(unidad) AS checked,
       count(unidad) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_predio r WHERE r.t_id = x.unidad)) AS dangling
FROM lc_derecho x
UNION ALL
SELECT 'lc_derecho' AS "table", 'interesado_lc_interesado' AS "column", count(interesado_lc_interesado) AS checked,
       count(interesado_lc_interesado) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_interesado r WHERE r.t_id = x.interesado_lc_interesado)) AS dangling
FROM lc_derecho x
UNION ALL
SELECT 'lc_derecho' AS "table", 'interesado_lc_agrupacioninteresados' AS "column", count(interesado_lc_agrupacioninteresados) AS checked,
       count(interesado_lc_agrupacioninteresados) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_agrupacioninteresados r WHERE r.t_id = x.interesado_lc_agrupacioninteresados)) AS dangling
FROM lc_derecho x
UNION ALL
SELECT 'lc_restriccion' AS "table", 'unidad' AS "column", count(unidad) AS checked,
       count(unidad) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_predio r WHERE r.t_id = x.unidad)) AS dangling
FROM lc_restriccion x
UNION ALL
SELECT 'lc_restriccion' AS "table", 'interesado_lc_interesado' AS "column", count(interesado_lc_interesado) AS checked,
       count(interesado_lc_interesado) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_interesado r WHERE r.t_id = x.interesado_lc_interesado)) AS dangling
FROM lc_restriccion x
UNION ALL
SELECT 'lc_restriccion' AS "table", 'interesado_lc_agrupacioninteresados' AS "column", count(interesado_lc_agrupacioninteresados) AS checked,
       count(interesado_lc_agrupacioninteresados) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lc_agrupacioninteresados r WHERE r.t_id = x.interesado_lc_agrupacioninteresados)) AS dangling
FROM lc_restriccion x
