"""Resumable export and the loader with quarantine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from landbook import Cadastre, jobs
from landbook.sources import load
from landbook.sources.cadastre import SchemaMismatch


def test_load_counts_quarantine_and_rerun(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    out = str(tmp_path / "load")
    counts = {r.table: r for r in load.load_cadastre(spark, folder, out).collect()}
    raw = Cadastre.read(spark, folder)
    for name, row in counts.items():
        assert row.read == raw[name].count()
        assert row.loaded + row.quarantined == row.read
        assert row.loaded == raw[name].where(F.col("t_id").isNotNull()).distinct().count()
    assert counts["lc_puntolevantamiento"].quarantined > 0
    [tables] = load.loaded_tables(spark, out)
    again = {r.table: tuple(r) for r in load.load_cadastre(spark, folder, out).collect()}
    assert again == {k: tuple(v) for k, v in counts.items()}
    assert len(os.listdir(out)) == 1
    quarantine = spark.read.parquet(tables.replace("/tables", "/quarantine/lc_puntolevantamiento"))
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {
        load.NULL_KEY, load.DUPLICATE}
    reread = Cadastre.read(spark, tables)
    assert reread["lc_puntolevantamiento"].count() == counts["lc_puntolevantamiento"].loaded


def test_load_keeps_one_of_each_copy_and_all_other_rows_of_a_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(load, "RUN", 3)
    rows = [(1, "a")] * 9 + [(1, "b"), (2, "c"), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "t_id long, name string")
    loaded, aside = load.split_rows(df, load.repeated_keys(df))
    assert sorted(map(tuple, loaded.collect())) == [(1, "a"), (1, "b"), (2, "c")]
    assert sorted(r.reason for r in aside.collect()) == [load.DUPLICATE] * 8 + [load.NULL_KEY] * 2


def test_load_fails_on_an_undeclared_column_and_reads_another_export_anew(spark, cadastre, tmp_path):
    rows = cadastre["lc_construccion"]
    for name, df in {"a": rows, "b": rows.limit(3), "c": rows.withColumn("material", F.lit("x"))}.items():
        df.write.parquet(str(tmp_path / name / "lc_construccion.parquet"))
    read = lambda name: load.load_cadastre(
        spark, str(tmp_path / name), str(tmp_path / "out"), tables=["lc_construccion"]).first().read
    assert (read("a"), read("b")) == (rows.count(), 3)
    with pytest.raises(SchemaMismatch, match="material"):
        read("c")


def test_basic_report_resumes_in_the_same_folder(spark, sf_small, tmp_path):
    first = jobs.basic_report(spark, sf_small, str(tmp_path / "out"))
    again = jobs.basic_report(spark, sf_small, str(tmp_path / "out"))
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())


def test_load_fails_on_a_schema_mismatch_before_writing(spark, tmp_path):
    src = tmp_path / "export"
    spark.createDataFrame([("1",)], "t_id string").write.parquet(str(src / "lc_terreno.parquet"))
    out = str(tmp_path / "load")
    with pytest.raises(SchemaMismatch):
        load.load_cadastre(spark, str(src), out, tables=["lc_terreno"])
    assert not os.path.exists(out)
