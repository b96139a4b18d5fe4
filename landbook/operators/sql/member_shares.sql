-- Share of each membership in percent, rounded half up to two places.
SELECT t_id AS membership_id, agrupacion AS group_id, interesado_lc_interesado AS party_id,
       CASE WHEN numerador IS NULL OR denominador IS NULL OR denominador = 0 THEN NULL
            ELSE CAST(CAST(sign(numerador) * sign(denominador)
                           * ((20000 * abs(CAST(numerador AS HUGEINT)) + abs(denominador))
                              // (2 * abs(denominador))) AS DECIMAL(14, 0)) * 0.01
                      AS DECIMAL(12, 2)) END AS share
FROM col_miembros
