"""Point-in-polygon and area on small hand-made shapes."""

from __future__ import annotations

import pytest

from landbook.operators.spatial import points_in_polygons, polygon_area
from landbook.sources.schemas import POINT, POLYGON
from pyspark.sql.types import LongType, StructField, StructType

X0, Y0 = 4700000.0, 1900000.0


def ring(*pts):
    pts = [(X0 + x, Y0 + y) for x, y in pts]
    return [{"x": x, "y": y} for x, y in pts + [pts[0]]]


SQUARE = [[ring((0, 0), (10, 0), (10, 10), (0, 10))]]
SQUARE_CW = [[ring((0, 0), (0, 10), (10, 10), (10, 0))]]
HOLED = [[ring((0, 0), (30, 0), (30, 30), (0, 30)), ring((10, 10), (20, 10), (20, 20), (10, 20))]]
TWO_PARTS = [[ring((0, 0), (5, 0), (5, 5), (0, 5))], [ring((100, 100), (104, 100), (104, 104))]]
# A concave "U": the notch between x = 4 and 6 above y = 4 is outside.
U_SHAPE = [[ring((0, 0), (10, 0), (10, 10), (6, 10), (6, 4), (4, 4), (4, 10), (0, 10))]]
BIG = [[ring((0, 0), (5000, 0), (5000, 5000), (0, 5000))]]


@pytest.fixture(scope="module")
def shapes(spark):
    schema = StructType([StructField("pid", LongType()), StructField("g", POLYGON)])
    return spark.createDataFrame([(1, SQUARE), (2, SQUARE_CW), (3, HOLED), (4, TWO_PARTS),
                                  (5, U_SHAPE), (6, BIG), (7, None)], schema)


def pts(spark, rows):
    schema = StructType([StructField("qid", LongType()), StructField("p", POINT)])
    return spark.createDataFrame(
        [(i, None if xy is None else {"x": X0 + xy[0], "y": Y0 + xy[1], "z": None})
         for i, xy in rows], schema)


def hits(spark, shapes, rows, pid):
    got = points_in_polygons(pts(spark, rows), "qid", "p", shapes, "pid", "g")
    return sorted(r.point_id for r in got.where(f"poly_id = {pid}").collect())


CASES = [
    (1, (5, 5)), (2, (0, 0)), (3, (10, 5)), (4, (5, 0)), (5, (10.000001, 5)),
    (6, (15, 15)), (7, (10, 10)), (8, (25, 25)), (9, (5, 7)), (10, (4, 7)),
    (11, (102, 101)), (12, (2, 2)), (13, (-0.5, 5)), (14, None), (15, (2500, 4999)),
]


@pytest.mark.parametrize("pid,expected", [
    (1, [1, 2, 3, 4, 7, 9, 10, 12]),         # inside, vertex and edges count
    (2, [1, 2, 3, 4, 7, 9, 10, 12]),         # same square, clockwise
    (3, [1, 2, 3, 4, 5, 7, 8, 9, 10, 12]),   # strictly in the hole (6) is out; its vertex (7) in
    (4, [1, 2, 4, 11, 12]),                  # two parts
    (5, [2, 3, 4, 7, 10, 12]),               # the notch excludes 1 and 9; its edge keeps 10
    (6, [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15]),
    (7, []),                                 # null geometry matches nothing
])
def test_points_in_polygon(spark, shapes, pid, expected):
    assert hits(spark, shapes, CASES, pid) == expected


def test_polygon_areas(spark, shapes):
    got = {r.pid: r.a for r in shapes.select("pid", polygon_area("g").alias("a")).collect()}
    assert got[1] == pytest.approx(100.0)
    assert got[2] == pytest.approx(100.0)
    assert got[3] == pytest.approx(900.0 - 100.0)
    assert got[4] == pytest.approx(25.0 + 8.0)
    assert got[5] == pytest.approx(100.0 - 12.0)
    assert got[7] is None
