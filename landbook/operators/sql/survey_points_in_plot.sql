-- Survey points lying in a plot polygon: inside or on the outer ring of a part
-- and not strictly inside one of its holes.  Ray crossing with the even-odd rule;
-- coordinates relative to the point.
WITH pt AS (
    SELECT DISTINCT t_id AS point_id, geometria.x AS px, geometria.y AS py
    FROM lc_puntolevantamiento
    WHERE geometria IS NOT NULL AND geometria.x IS NOT NULL AND geometria.y IS NOT NULL
),
part AS (
    SELECT t_id AS plot_id, unnest(range(1, len(geometria) + 1)) AS part_no, geometria
    FROM lc_terreno WHERE geometria IS NOT NULL
),
ring AS (
    SELECT plot_id, part_no, unnest(range(1, len(geometria[part_no]) + 1)) AS ring_no,
           geometria[part_no] AS rings
    FROM part
),
edge AS (
    SELECT plot_id, part_no, ring_no, unnest(range(2, len(rings[ring_no]) + 1)) AS i, rings[ring_no] AS r
    FROM ring
),
seg AS (
    SELECT plot_id, part_no, ring_no, r[i - 1].x AS x1, r[i - 1].y AS y1, r[i].x AS x2, r[i].y AS y2
    FROM edge
),
box AS (
    SELECT plot_id, min(least(x1, x2)) AS x0, max(greatest(x1, x2)) AS xm,
           min(least(y1, y2)) AS y0, max(greatest(y1, y2)) AS ym
    FROM seg GROUP BY plot_id
),
cand AS (
    SELECT b.plot_id, p.point_id, p.px, p.py
    FROM pt p JOIN box b ON p.px BETWEEN b.x0 AND b.xm AND p.py BETWEEN b.y0 AND b.ym
),
rel AS (
    SELECT c.plot_id, c.point_id, s.part_no, s.ring_no,
           s.x1 - c.px AS dx1, s.y1 - c.py AS dy1, s.x2 - c.px AS dx2, s.y2 - c.py AS dy2
    FROM cand c JOIN seg s ON s.plot_id = c.plot_id
),
ring_test AS (
    SELECT plot_id, point_id, part_no, ring_no,
           bool_or(dx1 * dy2 - dx2 * dy1 = 0 AND least(dx1, dx2) <= 0 AND greatest(dx1, dx2) >= 0
                   AND least(dy1, dy2) <= 0 AND greatest(dy1, dy2) >= 0) AS on_ring,
           sum(CASE WHEN (dy1 > 0) <> (dy2 > 0)
                         AND 0 < (dx2 - dx1) * (0 - dy1) / (dy2 - dy1) + dx1 THEN 1 ELSE 0 END) % 2 = 1 AS odd
    FROM rel GROUP BY ALL
),
part_test AS (
    SELECT plot_id, point_id, part_no,
           bool_or(ring_no = 1 AND (on_ring OR odd)) AS in_outer,
           bool_or(ring_no > 1 AND odd AND NOT on_ring) AS in_hole
    FROM ring_test GROUP BY ALL
)
SELECT DISTINCT plot_id, point_id
FROM part_test
WHERE in_outer AND NOT in_hole
