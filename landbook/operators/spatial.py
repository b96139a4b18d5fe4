"""Spatial joins on planar coordinates, as equi-joins on grid cells.

Spark has no spatial index, and a predicate join between points and polygons
would be a nested loop.  Instead every polygon is given one level of a
power-of-two grid at which its bounding box spans at most 2 x 2 cells, and
is exploded into those cells; every point is placed in its single cell at
each level in use.  The equi-join on (level, cell) yields candidate pairs,
the bounding box trims them, and an exact test on the polygon's rings
(evaluated JVM-side with higher-order functions) decides.  Work and shuffle
volume grow with the number of points and polygons, not their product, and
very large polygons do not explode into many cells.

Geometry: a polygon is ``array<array<array<struct<x,y>>>>`` - parts, then
rings (first outer, later holes), then closed vertex lists; orientation is
free.  A point is ``struct<x, y, z>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.functions.text import point_text
from landbook.operators import nesting
from landbook.sources.cadastre import Cadastre

# Edge length in metres of the finest grid cell; level k cells are BASE_CELL * 2**k.
BASE_CELL = 64.0


# -- ring predicates (SQL text over a ring ``r`` and a point ``px``, ``py``) --

def _edges(ring: str) -> str:
    """Indices i >= 1 of the edges (r[i-1], r[i]) of a closed ring."""
    return f"filter(sequence(0, size({ring}) - 1), i -> i > 0)"


def _on_edge(ring: str, px: str, py: str) -> str:
    """True when the point lies on some edge of the ring (vertices included).

    Coordinates are taken relative to the point: differences of nearby
    doubles are exact, so a point stored on a vertex or on an axis-parallel
    edge tests as on the edge without rounding noise.
    """
    ax, ay = f"({ring}[i - 1].x - {px})", f"({ring}[i - 1].y - {py})"
    bx, by = f"({ring}[i].x - {px})", f"({ring}[i].y - {py})"
    return (f"exists({_edges(ring)}, i -> {ax} * {by} - {bx} * {ay} = 0"
            f" AND least({ax}, {bx}) <= 0 AND greatest({ax}, {bx}) >= 0"
            f" AND least({ay}, {by}) <= 0 AND greatest({ay}, {by}) >= 0)")


def _odd_crossings(ring: str, px: str, py: str) -> str:
    """True when a ray from the point towards +x crosses the ring an odd
    number of times (even-odd rule; independent of orientation)."""
    ax, ay = f"({ring}[i - 1].x - {px})", f"({ring}[i - 1].y - {py})"
    bx, by = f"({ring}[i].x - {px})", f"({ring}[i].y - {py})"
    crosses = (f"(({ay} > 0) <> ({by} > 0))"
               f" AND (0 < try_divide(({bx} - {ax}) * (0 - {ay}), {by} - {ay}) + {ax})")
    return f"aggregate({_edges(ring)}, 0, (n, i) -> n + IF({crosses}, 1, 0)) % 2 = 1"


def covers_sql(polygon: str, px: str, py: str) -> str:
    """SQL predicate: the polygon contains the point or has it on a ring.

    Inside a part means inside or on its outer ring and not strictly inside
    one of its holes; the polygon covers the point if any part does.
    """
    outer = "p[0]"
    inside_outer = f"({_on_edge(outer, px, py)} OR {_odd_crossings(outer, px, py)})"
    hole_strict = f"({_odd_crossings('h', px, py)} AND NOT {_on_edge('h', px, py)})"
    no_hole = f"NOT exists(slice(p, 2, greatest(size(p) - 1, 0)), h -> {hole_strict})"
    return f"exists(filter({polygon}, p -> size(p) > 0), p -> {inside_outer} AND {no_hole})"


def covers(polygon: str, px: str, py: str) -> Column:
    return F.expr(covers_sql(polygon, px, py))


def ring_area_sql(ring: str) -> str:
    """Absolute shoelace area of a closed ring, relative to its first vertex."""
    x0, y0 = f"{ring}[0].x", f"{ring}[0].y"
    term = (f"(({ring}[i - 1].x - {x0}) * ({ring}[i].y - {y0})"
            f" - ({ring}[i].x - {x0}) * ({ring}[i - 1].y - {y0}))")
    return f"abs(aggregate({_edges(ring)}, CAST(0 AS DOUBLE), (s, i) -> s + {term})) / 2"


def polygon_area_sql(polygon: str) -> str:
    """Area of all parts' outer rings minus their holes, any orientation."""
    part = (f"{ring_area_sql('p[0]')} - aggregate(slice(p, 2, greatest(size(p) - 1, 0)),"
            f" CAST(0 AS DOUBLE), (s, h) -> s + {ring_area_sql('h')})")
    return (f"aggregate(filter({polygon}, p -> size(p) > 0), CAST(0 AS DOUBLE),"
            f" (t, p) -> t + {part})")


def polygon_area(polygon: str) -> Column:
    return F.expr(f"CASE WHEN {polygon} IS NULL THEN NULL ELSE {polygon_area_sql(polygon)} END")


# -- grid join ------------------------------------------------------------------

def _bbox(polygon: str) -> Column:
    xs = f"flatten(transform(flatten({polygon}), r -> transform(r, v -> v.x)))"
    ys = f"flatten(transform(flatten({polygon}), r -> transform(r, v -> v.y)))"
    return F.struct(F.expr(f"array_min({xs})").alias("x0"), F.expr(f"array_min({ys})").alias("y0"),
                    F.expr(f"array_max({xs})").alias("x1"), F.expr(f"array_max({ys})").alias("y1"))


def polygon_cells(polygons: DataFrame, id_col: str, geom_col: str,
                  base_cell: float = BASE_CELL) -> DataFrame:
    """(poly_id, level, cx, cy, bbox, geom): each polygon in at most 2x2 cells."""
    g = polygons.where(F.col(geom_col).isNotNull()).select(
        F.col(id_col).alias("poly_id"), F.col(geom_col).alias("geom"))
    g = g.withColumn("bbox", _bbox("geom")).where(F.col("bbox.x0").isNotNull())
    extent = F.greatest(F.col("bbox.x1") - F.col("bbox.x0"), F.col("bbox.y1") - F.col("bbox.y0"))
    level = F.greatest(F.lit(0), F.ceil(F.log2(extent / F.lit(base_cell)))).cast("int")
    g = g.withColumn("level", F.coalesce(level, F.lit(0)))
    size = F.lit(base_cell) * F.pow(F.lit(2.0), F.col("level"))
    g = g.withColumn("size", size)
    cx = F.sequence(F.floor(F.col("bbox.x0") / F.col("size")), F.floor(F.col("bbox.x1") / F.col("size")))
    cy = F.sequence(F.floor(F.col("bbox.y0") / F.col("size")), F.floor(F.col("bbox.y1") / F.col("size")))
    return (g.withColumn("cx", F.explode(cx)).withColumn("cy", F.explode(cy))
            .select("poly_id", "level", "cx", "cy", "bbox", "geom"))


def points_in_polygons(points: DataFrame, point_id: str, point_geom: str,
                       polygons: DataFrame, poly_id: str, poly_geom: str,
                       base_cell: float = BASE_CELL) -> DataFrame:
    """(poly_id, point_id, point) for every point the polygon covers.

    Duplicate point rows give duplicate pairs; callers de-duplicate where the
    copies are known to be identical.  The grid levels in use are collected
    first: at most a few dozen numbers, whatever the data size.
    """
    cells = polygon_cells(polygons, poly_id, poly_geom, base_cell)
    levels = sorted(r["level"] for r in cells.select("level").distinct().collect())
    if not levels:
        return points.sparkSession.createDataFrame(
            [], "poly_id bigint, point_id bigint, point struct<x:double,y:double,z:double>")
    pts = (points.where(F.col(point_geom).isNotNull()
                        & F.col(point_geom + ".x").isNotNull() & F.col(point_geom + ".y").isNotNull())
           .select(F.col(point_id).alias("point_id"), F.col(point_geom).alias("point"))
           .withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels]))))
    size = F.lit(base_cell) * F.pow(F.lit(2.0), F.col("level"))
    pts = (pts.withColumn("cx", F.floor(F.col("point.x") / size))
           .withColumn("cy", F.floor(F.col("point.y") / size)))
    cand = pts.join(cells, ["level", "cx", "cy"])
    in_box = ((F.col("point.x") >= F.col("bbox.x0")) & (F.col("point.x") <= F.col("bbox.x1"))
              & (F.col("point.y") >= F.col("bbox.y0")) & (F.col("point.y") <= F.col("bbox.y1")))
    return (cand.where(in_box).where(covers("geom", "point.x", "point.y"))
            .select("poly_id", "point_id", "point"))


# -- cadastral uses -------------------------------------------------------------

def survey_points_in_plot(c: Cadastre, base_cell: float = BASE_CELL) -> DataFrame:
    """(plot_id, point_id) for every survey point lying in a plot polygon."""
    pairs = points_in_polygons(c["lc_puntolevantamiento"], "t_id", "geometria",
                               c["lc_terreno"], "t_id", "geometria", base_cell)
    return pairs.select(F.col("poly_id").alias("plot_id"), "point_id").distinct()


def point_coordinates(c: Cadastre) -> DataFrame:
    """(point_id, coordinates) per distinct survey point with a geometry."""
    pts = c["lc_puntolevantamiento"].where(F.col("geometria").isNotNull())
    return (pts.select(F.col("t_id").alias("point_id"), point_text("geometria").alias("coordinates"))
            .dropDuplicates(["point_id"]))


def survey_point_lists(c: Cadastre, plots: DataFrame | None = None, base_cell: float = BASE_CELL) -> DataFrame:
    """(owner_id, nodes): survey point nodes per plot, by ascending id, for some plots (ids) or all.

    Copies of a point (same id, same values) collapse with ``array_distinct``
    inside the same aggregation, so no separate de-duplication shuffle runs.
    """
    pairs = points_in_polygons(c["lc_puntolevantamiento"], "t_id", "geometria",
                               nesting.among(c["lc_terreno"], "t_id", plots), "t_id", "geometria", base_cell)
    nodes = pairs.select(F.col("poly_id").alias("owner_id"),
                         nesting.node("point_id", [("Coordenadas", point_text("point"))]).alias("n"))
    return (nodes.groupBy("owner_id")
            .agg(F.array_sort(F.array_distinct(F.collect_list("n"))).alias("lc_puntolevantamiento")))


def survey_points_per_plot(c: Cadastre, base_cell: float = BASE_CELL) -> DataFrame:
    """(plot_id, position, point_id, coordinates), positions by ascending id."""
    pairs = survey_points_in_plot(c, base_cell)
    coords = point_coordinates(c)
    from pyspark.sql import Window
    w = Window.partitionBy("plot_id").orderBy("point_id")
    return (pairs.join(coords, "point_id")
            .withColumn("position", F.row_number().over(w))
            .select("plot_id", "position", "point_id", "coordinates"))


def plot_geometry_area(c: Cadastre) -> DataFrame:
    """(plot_id, geometry_area, stored_area) for every plot."""
    return c["lc_terreno"].select(F.col("t_id").alias("plot_id"),
                                  polygon_area("geometria").alias("geometry_area"),
                                  F.col("area_terreno").alias("stored_area"))


def survey_points_in_buildings(c: Cadastre, buildings: DataFrame | None = None,
                               points: tuple[str, str] = ("lc_puntolevantamiento", "geometria"),
                               footprint: str = "geometria",
                               base_cell: float = BASE_CELL) -> DataFrame:
    """(building_id, plot_id, point_id, point): survey points lying on a
    building's footprint, carried to the plot through the building's parcels.

    ``buildings`` (column ``building_id``, optionally with ``request_id``)
    restricts the footprints; with ``request_id`` the result carries it.
    Repeats are kept: a point on two buildings, or a building of two parcels,
    gives one row per path.  Plots come from plot-only links of the parcels.
    """
    from landbook.operators.selection import building_links, plot_parcel_links

    b = c["lc_construccion"].where(F.col(footprint).isNotNull())
    keys = ["building_id"]
    if buildings is not None:
        keys = [k for k in ("request_id", "building_id") if k in buildings.columns]
        b = b.join(buildings.select(F.col("building_id").alias("t_id")).distinct(), "t_id",
                   "left_semi")
    table, geom = points
    pairs = points_in_polygons(c[table], "t_id", geom, b, "t_id", footprint, base_cell)
    pairs = pairs.select(F.col("poly_id").alias("building_id"), "point_id", "point")
    if buildings is not None and "request_id" in keys:
        pairs = pairs.join(buildings.select(*keys), "building_id")
    to_plot = (building_links(c).select("parcel_id", "building_id")
               .join(plot_parcel_links(c).select("parcel_id", "plot_id"), "parcel_id")
               .drop("parcel_id"))
    return pairs.join(to_plot, "building_id").select(*keys, "plot_id", "point_id", "point")
