-- Planar area of each plot polygon (outer rings minus holes) beside its stored area.
-- Ring sums are left folds in vertex order, relative to the ring's first vertex.
WITH ring_area AS (
    SELECT t.t_id,
           list_transform(t.geometria, lambda p: list_transform(p, lambda r:
               abs(list_reduce(list_transform(range(2, len(r) + 1), lambda i:
                   (r[i - 1].x - r[1].x) * (r[i].y - r[1].y)
                   - (r[i].x - r[1].x) * (r[i - 1].y - r[1].y)),
                   lambda a, b: a + b, 0.0::DOUBLE)) / 2
           )) AS parts
    FROM lc_terreno t
)
SELECT t.t_id AS plot_id,
       CASE WHEN t.geometria IS NULL THEN NULL ELSE
           list_reduce(list_transform(list_filter(a.parts, lambda p: len(p) > 0), lambda p:
               p[1] - list_reduce(p[2:], lambda x, y: x + y, 0.0::DOUBLE)),
               lambda x, y: x + y, 0.0::DOUBLE) END AS geometry_area,
       t.area_terreno AS stored_area
FROM lc_terreno t
JOIN ring_area a ON a.t_id = t.t_id
