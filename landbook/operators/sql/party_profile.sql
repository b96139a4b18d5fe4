-- Document label and value, kind label and value of each party.
SELECT t_id AS party_id, nombre AS name,
       coalesce(tipo_documento, 'Documento de identidad') AS doc_label,
       documento_identidad AS doc_value,
       CASE WHEN tipo = 'Persona_Juridica' THEN 'Tipo interesado jurídico' ELSE 'Género' END AS kind_label,
       CASE WHEN tipo = 'Persona_Juridica' THEN tipo ELSE sexo END AS kind_value
FROM lc_interesado
