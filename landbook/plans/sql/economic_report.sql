-- Economic report for every plot: stored appraisals and areas of the plot, its
-- parcels, their buildings and the buildings' units, nested per plot.
WITH units_of_building AS (
    SELECT lc_construccion AS building_id,
           to_json(list(json_object('id', t_id, 'attributes', json_object(
               'Avalúo', avaluo_unidad_construccion,
               'Área construida', area_construida,
               'Área privada construida', area_privada_construida,
               'Número de pisos', total_pisos,
               'Ubicación en el piso', planta_ubicacion,
               'Uso', uso,
               'Año construcción', anio_construccion)) ORDER BY t_id)) AS nodes
    FROM lc_unidadconstruccion
    WHERE lc_construccion IS NOT NULL
    GROUP BY lc_construccion
),
building_node AS (
    SELECT b.t_id,
           json_object('id', b.t_id, 'attributes', json_object(
               'Avalúo', b.avaluo_construccion,
               'Área construcción', b.area_construccion,
               'lc_unidadconstruccion', coalesce(u.nodes, '[]'::JSON))) AS node
    FROM lc_construccion b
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
               'Avalúo predio', p.avaluo_catastral,
               'Tipo', p.tipo,
               'lc_construccion', coalesce(b.nodes, '[]'::JSON))) AS node
    FROM lc_predio p
    LEFT JOIN buildings_of_parcel b ON b.parcel_id = p.t_id
),
parcels_of_plot AS (
    SELECT l.ue_lc_terreno AS plot_id, to_json(list(p.node ORDER BY p.t_id)) AS nodes
    FROM col_uebaunit l
    JOIN parcel_node p ON p.t_id = l.baunit
    WHERE l.ue_lc_terreno IS NOT NULL AND l.ue_lc_construccion IS NULL
      AND l.ue_lc_unidadconstruccion IS NULL
    GROUP BY l.ue_lc_terreno
)
SELECT t.t_id AS request_id, t.t_id AS id,
       json_object('id', t.t_id, 'attributes', json_object(
           'Avalúo', t.avaluo_terreno,
           'Área', t.area_terreno,
           'lc_predio', coalesce(pp.nodes, '[]'::JSON)))::VARCHAR AS document
FROM lc_terreno t
LEFT JOIN parcels_of_plot pp ON pp.plot_id = t.t_id
