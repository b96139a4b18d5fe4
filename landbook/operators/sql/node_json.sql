-- Party node of every party as JSON, nulls kept, row-dependent keys included.
SELECT t_id AS party_id,
       json_object('id', t_id, 'attributes', json_object(
           'Tipo', tipo,
           coalesce(tipo_documento, 'Documento de identidad'), documento_identidad,
           'Nombre', nombre,
           CASE WHEN tipo = 'Persona_Juridica' THEN 'Tipo interesado jurídico' ELSE 'Género' END,
           CASE WHEN tipo = 'Persona_Juridica' THEN tipo ELSE sexo END,
           'lc_interesadocontacto',
           CASE WHEN telefono1 IS NOT NULL OR correo_electronico IS NOT NULL
                THEN to_json([json_object('id', t_id, 'attributes', json_object(
                    'Teléfono 1', telefono1, 'Teléfono 2', NULL,
                    'Domicilio notificación', NULL, 'Correo electrónico', correo_electronico))])
                ELSE '[]'::JSON END))::VARCHAR AS json
FROM lc_interesado
