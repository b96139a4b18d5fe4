-- Record-card report for every plot: plot area and the identity fields of
-- each parcel linked to it by a plot-only link, as one JSON document per plot.
WITH parcel_node AS (
    SELECT t_id,
           json_object('id', t_id, 'attributes', json_object(
               'Nombre', nombre,
               'Departamento', departamento,
               'Municipio', municipio,
               'Id operación', id_operacion,
               'FMI', codigo_orip || '-' || matricula_inmobiliaria,
               'Número predial', numero_predial,
               'Número predial anterior', numero_predial_anterior,
               'Tipo', tipo)) AS node
    FROM lc_predio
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
           'Área', t.area_terreno,
           'lc_predio', coalesce(pp.nodes, '[]'::JSON)))::VARCHAR AS document
FROM lc_terreno t
LEFT JOIN parcels_of_plot pp ON pp.plot_id = t.t_id
