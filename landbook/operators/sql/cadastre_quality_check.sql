-- Rows that break a rule of consistency.
WITH link AS (
    SELECT ue_lc_terreno AS plot_id, baunit AS parcel_id FROM col_uebaunit
    WHERE ue_lc_construccion IS NULL AND ue_lc_unidadconstruccion IS NULL
      AND ue_lc_terreno IN (SELECT t_id FROM lc_terreno) AND baunit IN (SELECT t_id FROM lc_predio)
),
number AS (SELECT t_id, regexp_replace(numero_predial, '^\s+|\s+$', '', 'g') AS n FROM lc_predio),
record AS (
    SELECT 'right_without_holder' AS rule, t_id, interesado_lc_interesado AS party,
           interesado_lc_agrupacioninteresados AS grp FROM lc_derecho
    UNION ALL
    SELECT 'restriction_without_holder', t_id, interesado_lc_interesado, interesado_lc_agrupacioninteresados
    FROM lc_restriccion
)
SELECT 'plot_without_parcel' AS rule, t_id AS id FROM lc_terreno t
WHERE NOT EXISTS (SELECT 1 FROM link WHERE plot_id = t.t_id)
UNION ALL
SELECT 'parcel_without_plot', t_id FROM lc_predio p WHERE NOT EXISTS (SELECT 1 FROM link WHERE parcel_id = p.t_id)
UNION ALL
SELECT 'parcel_without_right', t_id FROM lc_predio p WHERE NOT EXISTS (SELECT 1 FROM lc_derecho WHERE unidad = p.t_id)
UNION ALL
SELECT rule, t_id FROM record r
WHERE NOT EXISTS (SELECT 1 FROM lc_interesado i WHERE i.t_id = r.party)
  AND NOT EXISTS (SELECT 1 FROM lc_agrupacioninteresados g WHERE g.t_id = r.grp)
UNION ALL
SELECT 'bad_parcel_number', t_id FROM number WHERE n IS NULL OR NOT regexp_full_match(n, '[0-9]{30}')
UNION ALL
SELECT 'repeated_parcel_number', t_id FROM number WHERE n IN (SELECT n FROM number WHERE n IS NOT NULL GROUP BY n HAVING count(*) > 1)
UNION ALL
SELECT 'group_without_members', t_id FROM lc_agrupacioninteresados g
WHERE NOT EXISTS (SELECT 1 FROM col_miembros m JOIN lc_interesado i ON i.t_id = m.interesado_lc_interesado
                  WHERE m.agrupacion = g.t_id)
UNION ALL
SELECT 'bad_shares', t_id FROM lc_agrupacioninteresados g
WHERE (SELECT count(*) > 0 AND (bool_or(numerador IS NULL OR denominador IS NULL OR denominador = 0)
              OR sum(numerador::DOUBLE / nullif(denominador, 0)) NOT BETWEEN 0.999 AND 1.001)
       FROM col_miembros m WHERE m.agrupacion = g.t_id)
