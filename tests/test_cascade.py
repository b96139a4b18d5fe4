"""Cascading delete on small hand-made graphs: chain, diamond, cycle, missing seed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from landbook.operators import cascade


@pytest.fixture(scope="module")
def graph(spark):
    # a <- b <- c (chain); a <- d, a <- e, d <- f, e <- f (diamond);
    # g <-> h (cycle); b rows 21, 22 both point at a 1.
    a = spark.createDataFrame([(1,), (2,)], "t_id bigint")
    b = spark.createDataFrame([(21, 1), (22, 1), (23, 2)], "t_id bigint, a_ref bigint")
    c = spark.createDataFrame([(31, 21), (32, None), (33, 99)], "t_id bigint, b_ref bigint")
    d = spark.createDataFrame([(41, 1)], "t_id bigint, a_ref bigint")
    e = spark.createDataFrame([(51, 1)], "t_id bigint, a_ref bigint")
    f = spark.createDataFrame([(61, 41, 51), (61, 41, 51)], "t_id bigint, d_ref bigint, e_ref bigint")
    g = spark.createDataFrame([(71, 81)], "t_id bigint, h_ref bigint")
    h = spark.createDataFrame([(81, 71)], "t_id bigint, g_ref bigint")
    tables = {"a": a, "b": b, "c": c, "d": d, "e": e, "f": f, "g": g, "h": h}
    fks = [("b", "a_ref", "a"), ("c", "b_ref", "b"), ("d", "a_ref", "a"), ("e", "a_ref", "a"),
           ("f", "d_ref", "d"), ("f", "e_ref", "e"), ("g", "h_ref", "h"), ("h", "g_ref", "g")]
    return tables, fks


def seeds(spark, rows):
    return spark.createDataFrame(rows, "table string, key bigint")


def closure(spark, graph, rows):
    tables, fks = graph
    got = cascade.cascade_closure(tables, fks, seeds(spark, rows)).collect()
    return {(r.table, r.key): r.depth for r in got}


def test_chain_and_diamond(spark, graph):
    got = closure(spark, graph, [("a", 1)])
    assert got == {("a", 1): 0, ("b", 21): 1, ("b", 22): 1, ("d", 41): 1, ("e", 51): 1,
                   ("c", 31): 2, ("f", 61): 2}


def test_cycle_ends(spark, graph):
    assert closure(spark, graph, [("g", 71)]) == {("g", 71): 0, ("h", 81): 1}


def test_missing_seed_still_reaches_its_referencers(spark, graph):
    got = closure(spark, graph, [("b", 99), ("a", 5)])
    assert got == {("c", 33): 1}


def test_referencing_rows(spark, graph):
    tables, fks = graph
    got = cascade.referencing_rows(tables, fks, seeds(spark, [("a", 1), ("b", 99)])).collect()
    assert sorted((r.table, r.key, r.via_column) for r in got) == [
        ("b", 21, "a_ref"), ("b", 22, "a_ref"), ("c", 33, "b_ref"), ("d", 41, "a_ref"),
        ("e", 51, "a_ref")]


def test_counts_and_snapshot(spark, graph, tmp_path):
    tables, fks = graph
    s = seeds(spark, [("a", 1), ("a", 1), ("zz", 3)])
    counts = cascade.cascade_delete_counts(cascade.cascade_closure(tables, fks, s)).collect()
    assert {r.table: r.rows for r in counts} == {"a": 1, "b": 2, "c": 1, "d": 1, "e": 1,
                                                 "f": 1, None: 7}
    out = str(tmp_path / "snapshot")
    left = {r.table: r.rows for r in cascade.cascade_delete(tables, fks, s, out).collect()}
    # Both copies of f 61 go; c 32 (null reference) and c 33 (dangling) stay.
    assert left == {"a": 1, "b": 1, "c": 2, "d": 0, "e": 0, "f": 0, "g": 1, "h": 1}
    snap = cascade.snapshot_path(spark, out)
    assert snap is not None and os.path.exists(snap.replace("file:", "") + "/_SUCCESS")
    # Inputs are unchanged.
    assert tables["f"].count() == 2
    survivors = spark.read.parquet(snap + "/b")
    assert survivors.where(F.col("a_ref") == 1).count() == 0


def test_failed_delete_leaves_no_readable_table(spark, graph, tmp_path):
    tables, fks = graph
    stops = tables["h"].withColumn("stop", F.raise_error(F.lit("stopped")).cast("string"))
    out = tmp_path / "snapshot"
    with pytest.raises(Exception, match="stopped"):
        cascade.cascade_delete({**tables, "h": stops}, fks, seeds(spark, [("a", 1)]), str(out))
    assert cascade.snapshot_path(spark, str(out)) is None
    assert all(name.startswith("_") for name in os.listdir(out))
