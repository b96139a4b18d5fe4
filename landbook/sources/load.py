"""Loading an export: declared schemas, key checks and quarantine.

Each table is read with its declared schema (a stored type that differs or a
column that is not declared fails the load before anything is written).  Rows with a null key are set
aside, and exact copies of a row load once with the other copies set aside,
each with a reason.  Clean rows are written as typed Parquet tables that the
reports read (``<table>.parquet`` under ``tables``, so ``Cadastre.read``
opens a load directly); everything else passes unchanged, dirty text included.

A load writes into ``<out>/input=<identity>/attempt=<run>``, where the identity
follows from the files of the export, and marks the attempt complete with
``_SUCCESS`` only when every table is written.  Running it again after a
completed load returns the same counts without writing anything; after an
interrupted one, or for another export, it loads into a fresh attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.sources import files
from landbook.sources.cadastre import read_table
from landbook.sources.schemas import TABLES

NULL_KEY = "null key"
DUPLICATE = "duplicate row"


#: Copies of a row are made in runs of at most this many.
RUN = 10_000


def repeated_keys(df: DataFrame) -> DataFrame:
    """The ``t_id`` values that more than one row has, found from the key column alone."""
    return df.where("t_id is not null").groupBy("t_id").agg(F.count("*").alias("n")).where("n > 1").select("t_id")


def split_rows(df: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) rows of one table.

    Whole rows are compared only where their key repeats; ``repeated`` holds
    those keys, stored, so that Spark knows how many there are.
    """
    cols = df.columns
    keyed = df.where("t_id is not null")
    counted = keyed.join(repeated, "t_id", "left_semi").groupBy(*cols).agg(F.count("*").alias("__n"))
    loaded = keyed.join(repeated, "t_id", "left_anti").select(*cols).unionByName(counted.select(*cols))
    # Two steps keep each array short, however many copies there are.
    copies = (counted.where("__n > 1")
              .withColumn("__run", F.explode(F.expr(f"sequence(0L, (__n - 2) div {RUN})")))
              .withColumn("__copy", F.explode(F.expr(f"sequence(1L, least({RUN}, __n - 1 - __run * {RUN}))"))))
    quarantined = df.where("t_id is null").select(*cols, F.lit(NULL_KEY).alias("reason")).unionByName(
        copies.select(*cols, F.lit(DUPLICATE).alias("reason")))
    return loaded, quarantined


def load_cadastre(spark: SparkSession, folder: str, out: str,
                  tables: Iterable[str] | None = None, fmt: str = "parquet",
                  run_id: str | None = None) -> DataFrame:
    """Load the export in ``folder`` into ``out``; (table, read, loaded, quarantined)."""
    names = list(tables) if tables is not None else list(TABLES)
    paths = {name: f"{folder.rstrip('/')}/{name}.{fmt}" for name in names}
    out = f"{out.rstrip('/')}/input={files.identity(spark, paths.values())}"
    done = files.committed_attempt(spark, out)
    if done is None:
        frames = {name: read_table(spark, path, name, fmt=fmt, whole=True) for name, path in paths.items()}
        attempt = f"{out}/attempt={run_id or uuid.uuid4().hex[:12]}"
        for name, df in frames.items():
            keys = f"{attempt}/repeated/{name}"
            repeated_keys(df).write.mode("errorifexists").parquet(keys)
            loaded, quarantined = split_rows(df, spark.read.schema("t_id long").parquet(keys))
            loaded.write.mode("errorifexists").parquet(f"{attempt}/tables/{name}.parquet")
            quarantined.write.mode("errorifexists").parquet(f"{attempt}/quarantine/{name}")
        files.touch(spark, f"{attempt}/_SUCCESS")
        done = attempt
    return load_counts(spark, done, names)


def load_counts(spark: SparkSession, attempt: str, names: Iterable[str]) -> DataFrame:
    """(table, read, loaded, quarantined) from a completed load.

    Only row counts are needed, so the scans read no columns.
    """
    frames = []
    for name in names:
        frames.append(spark.read.parquet(f"{attempt}/tables/{name}.parquet").select(
            F.lit(name).alias("table"), F.lit(1).alias("l"), F.lit(0).alias("q")))
        frames.append(spark.read.parquet(f"{attempt}/quarantine/{name}").select(
            F.lit(name).alias("table"), F.lit(0).alias("l"), F.lit(1).alias("q")))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    sums = rows.groupBy("table").agg(F.sum("l").cast("long").alias("loaded"),
                                     F.sum("q").cast("long").alias("quarantined"))
    return sums.select("table", (F.col("loaded") + F.col("quarantined")).alias("read"),
                       "loaded", "quarantined")


def loaded_tables(spark: SparkSession, out: str) -> list[str]:
    """Folders of typed tables under ``out``, one for each export loaded there."""
    done = [files.committed_attempt(spark, path) for path in files.list_dirs(spark, out, prefix="input=")]
    return [f"{path}/tables" for path in done if path is not None]
