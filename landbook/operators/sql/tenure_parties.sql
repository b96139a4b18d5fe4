-- Each record's existing direct party, with profile and contacts.
WITH record AS (
    SELECT 'right' AS kind, t_id, interesado_lc_interesado AS party_id FROM lc_derecho
    UNION ALL
    SELECT 'restriction', t_id, interesado_lc_interesado FROM lc_restriccion
)
SELECT r.kind, r.t_id AS record_id, p.t_id AS party_id, p.nombre AS name,
       coalesce(p.tipo_documento, 'Documento de identidad') AS doc_label,
       p.documento_identidad AS doc_value,
       CASE WHEN p.tipo = 'Persona_Juridica' THEN 'Tipo interesado jurídico' ELSE 'Género' END AS kind_label,
       CASE WHEN p.tipo = 'Persona_Juridica' THEN p.tipo ELSE p.sexo END AS kind_value,
       p.telefono1, p.correo_electronico
FROM record r
JOIN lc_interesado p ON p.t_id = r.party_id
