-- One-line address: non-null parts joined by spaces, spaces trimmed at both ends.
SELECT t_id AS address_id,
       trim(concat_ws(' ', clase_via_principal, valor_via_principal, letra_via_principal,
                      sector_ciudad, valor_via_generadora, letra_via_generadora,
                      numero_predio, sector_predio, complemento, nombre_predio), ' ') AS line
FROM extdireccion
