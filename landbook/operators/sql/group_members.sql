-- Members of held groups that exist as parties, with profile, contacts and share.
WITH held AS (
    SELECT interesado_lc_agrupacioninteresados AS group_id FROM lc_derecho
    UNION
    SELECT interesado_lc_agrupacioninteresados FROM lc_restriccion
),
share AS (
    SELECT agrupacion AS group_id, interesado_lc_interesado AS party_id,
           min(CASE WHEN numerador IS NULL OR denominador IS NULL OR denominador = 0 THEN NULL
                    ELSE CAST(CAST(sign(numerador) * sign(denominador)
                                   * ((20000 * abs(CAST(numerador AS HUGEINT)) + abs(denominador))
                                      // (2 * abs(denominador))) AS DECIMAL(14, 0)) * 0.01
                              AS DECIMAL(12, 2)) END) AS share
    FROM col_miembros
    WHERE interesado_lc_interesado IS NOT NULL
    GROUP BY 1, 2
)
SELECT s.group_id, p.t_id AS party_id, p.nombre AS name,
       coalesce(p.tipo_documento, 'Documento de identidad') AS doc_label,
       p.documento_identidad AS doc_value, p.sexo AS gender,
       p.telefono1, p.correo_electronico, s.share
FROM share s
JOIN held h ON h.group_id = s.group_id
JOIN lc_interesado p ON p.t_id = s.party_id
