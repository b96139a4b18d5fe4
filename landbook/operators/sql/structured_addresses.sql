-- Addresses with the level and key of their first set owner column.
SELECT t_id AS address_id,
       CASE WHEN lc_terreno_ext_direccion_id IS NOT NULL THEN 'plot'
            WHEN lc_construccion_ext_direccion_id IS NOT NULL THEN 'building'
            WHEN lc_unidadconstruccion_ext_direccion_id IS NOT NULL THEN 'unit' END AS level,
       coalesce(lc_terreno_ext_direccion_id, lc_construccion_ext_direccion_id,
                lc_unidadconstruccion_ext_direccion_id) AS owner_id,
       tipo_direccion, codigo_postal,
       trim(concat_ws(' ', clase_via_principal, valor_via_principal, letra_via_principal,
                      sector_ciudad, valor_via_generadora, letra_via_generadora,
                      numero_predio, sector_predio, complemento, nombre_predio), ' ') AS line
FROM extdireccion
