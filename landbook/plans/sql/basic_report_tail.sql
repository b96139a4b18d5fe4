-- Basic report over the whole cadastre: one document per plot.
, parcels_of_plot AS (
    SELECT l.plot_id, to_json(list(p.node ORDER BY p.t_id)) AS nodes
    FROM plot_only_link l
    JOIN parcel_node p ON p.t_id = l.parcel_id
    GROUP BY l.plot_id
)
SELECT t.t_id AS request_id, t.t_id AS id,
       json_object('id', t.t_id, 'attributes', json_object(
           'Área', t.area_terreno,
           'extdireccion', coalesce(a.nodes, '[]'::JSON),
           'lc_predio', coalesce(pp.nodes, '[]'::JSON)))::VARCHAR AS document
FROM lc_terreno t
LEFT JOIN plot_addresses a ON a.owner_id = t.t_id
LEFT JOIN parcels_of_plot pp ON pp.plot_id = t.t_id
