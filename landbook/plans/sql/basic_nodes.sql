-- Shared part of the basic report: address, unit, building and parcel nodes.
-- Completed by a tail that picks the plots (whole cadastre or lookups).
WITH address_node AS (
    SELECT t_id, lc_terreno_ext_direccion_id AS plot_owner,
           lc_construccion_ext_direccion_id AS building_owner,
           lc_unidadconstruccion_ext_direccion_id AS unit_owner,
           json_object('id', t_id, 'attributes', json_object(
               'Tipo dirección', tipo_direccion,
               'Código postal', codigo_postal,
               'Dirección', trim(concat_ws(' ', clase_via_principal, valor_via_principal,
                   letra_via_principal, sector_ciudad, valor_via_generadora,
                   letra_via_generadora, numero_predio, sector_predio, complemento,
                   nombre_predio), ' '))) AS node
    FROM extdireccion
),
unit_addresses AS (
    SELECT unit_owner AS owner_id, to_json(list(node ORDER BY t_id)) AS nodes
    FROM address_node WHERE unit_owner IS NOT NULL GROUP BY unit_owner
),
building_addresses AS (
    SELECT building_owner AS owner_id, to_json(list(node ORDER BY t_id)) AS nodes
    FROM address_node WHERE building_owner IS NOT NULL GROUP BY building_owner
),
plot_addresses AS (
    SELECT plot_owner AS owner_id, to_json(list(node ORDER BY t_id)) AS nodes
    FROM address_node WHERE plot_owner IS NOT NULL GROUP BY plot_owner
),
units_of_building AS (
    SELECT u.lc_construccion AS building_id,
           to_json(list(json_object('id', u.t_id, 'attributes', json_object(
               'Número de pisos', u.total_pisos,
               'Número de habitaciones', u.total_habitaciones,
               'Número de baños', u.total_banios,
               'Número de locales', u.total_locales,
               'Tipo construcción', u.tipo_construccion,
               'Tipo unidad de construcción', u.tipo_unidad_construccion,
               'Tipo de planta', u.tipo_planta,
               'Tipo dominio', u.tipo_dominio,
               'Ubicación en el piso', u.planta_ubicacion,
               'Área construida', u.area_construida,
               'Uso', u.uso,
               'extdireccion', coalesce(a.nodes, '[]'::JSON))) ORDER BY u.t_id)) AS nodes
    FROM lc_unidadconstruccion u
    LEFT JOIN unit_addresses a ON a.owner_id = u.t_id
    WHERE u.lc_construccion IS NOT NULL
    GROUP BY u.lc_construccion
),
building_node AS (
    SELECT b.t_id,
           json_object('id', b.t_id, 'attributes', json_object(
               'Área', b.area_construccion,
               'extdireccion', coalesce(a.nodes, '[]'::JSON),
               'lc_unidadconstruccion', coalesce(u.nodes, '[]'::JSON))) AS node
    FROM lc_construccion b
    LEFT JOIN building_addresses a ON a.owner_id = b.t_id
    LEFT JOIN units_of_building u ON u.building_id = b.t_id
),
buildings_of_parcel AS (
    SELECT l.baunit AS parcel_id, to_json(list(b.node ORDER BY b.t_id)) AS nodes
    FROM col_uebaunit l
    JOIN building_node b ON b.t_id = l.ue_lc_construccion
    WHERE l.baunit IS NOT NULL
    GROUP BY l.baunit
),
parcel_node AS (
    SELECT p.t_id,
           json_object('id', p.t_id, 'attributes', json_object(
               'Nombre', p.nombre,
               'Departamento', p.departamento,
               'Municipio', p.municipio,
               'Id operación', p.id_operacion,
               'FMI', p.codigo_orip || '-' || p.matricula_inmobiliaria,
               'Número predial', p.numero_predial,
               'Número predial anterior', p.numero_predial_anterior,
               'Tipo', p.tipo,
               'lc_construccion', coalesce(b.nodes, '[]'::JSON))) AS node
    FROM lc_predio p
    LEFT JOIN buildings_of_parcel b ON b.parcel_id = p.t_id
),
plot_only_link AS (
    SELECT t_id AS link_id, ue_lc_terreno AS plot_id, baunit AS parcel_id
    FROM col_uebaunit
    WHERE baunit IS NOT NULL AND ue_lc_terreno IS NOT NULL
      AND ue_lc_construccion IS NULL AND ue_lc_unidadconstruccion IS NULL
)
