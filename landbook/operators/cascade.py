"""Set-based cascading delete over any tables with single-column keys.

The foreign keys are an input: ``(child_table, child_column, parent_table)``
with ``t_id`` as every table's key.  All references are stacked once into an
edge relation ``(table, key, via_column, parent_table, parent_key)``; a round
of the closure is then one join of the edges with the frontier, whatever the
number of foreign keys.  The closure is a breadth-first frontier loop: each
round's new rows are anti-joined against the rows already reached and
checkpointed to the session's shared checkpoint folder, which cuts the
lineage and lets a lost executor recompute from the last round only.
Deleting writes the surviving rows of every table as a new snapshot; the
input tables are never changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.session import checkpoint_dir
from landbook.sources import files

ForeignKey = tuple[str, str, str]
KEY = "t_id"


def edges(tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey]) -> DataFrame:
    """Every non-null reference as (table, key, via_column, parent_table, parent_key)."""
    frames = []
    for child, column, parent in foreign_keys:
        frames.append(tables[child].where(F.col(column).isNotNull()).select(
            F.lit(child).alias("table"), F.col(KEY).cast("long").alias("key"),
            F.lit(column).alias("via_column"), F.lit(parent).alias("parent_table"),
            F.col(column).cast("long").alias("parent_key")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (table, key) of every row of every table."""
    frames = [df.select(F.lit(name).alias("table"), F.col(KEY).cast("long").alias("key"))
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("key").isNotNull()).distinct()


def seed_frame(seeds: DataFrame) -> DataFrame:
    """Seeds as (table, key); a ``t_id`` column is accepted for ``key``."""
    if "key" not in seeds.columns and KEY in seeds.columns:
        seeds = seeds.withColumnRenamed(KEY, "key")
    return seeds.select("table", F.col("key").cast("long").alias("key"))


def referencing_rows(tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey],
                     seeds: DataFrame) -> DataFrame:
    """(table, key, via_column) of rows pointing directly at a seed value.

    Seeds that do not exist still match the values that reference them.
    """
    seeds = seed_frame(seeds)
    targets = seeds.select(F.col("table").alias("parent_table"),
                           F.col("key").cast("long").alias("parent_key")).distinct()
    return (edges(tables, foreign_keys).join(targets, ["parent_table", "parent_key"], "left_semi")
            .select("table", "key", "via_column").distinct())


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cascade_closure(tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey],
                    seeds: DataFrame) -> DataFrame:
    """(table, key, depth): existing seeds at depth 0 and every row that
    depends on them, at the depth where it is first reached.

    Ends when a round adds nothing, so cycles terminate and chains may have
    any length; one Spark action per round.
    """
    foreign_keys = list(foreign_keys)
    graph = _checkpoint(edges(tables, foreign_keys).select(
        "table", "key", "parent_table", "parent_key"))
    seed_keys = seed_frame(seeds).distinct()
    visited = _checkpoint(seed_keys.join(all_keys(tables), ["table", "key"], "left_semi")
                          .withColumn("depth", F.lit(0)))
    frontier = seed_keys
    depth = 0
    while True:
        depth += 1
        reached = (graph.join(frontier.select(F.col("table").alias("parent_table"),
                                              F.col("key").alias("parent_key")),
                              ["parent_table", "parent_key"], "left_semi")
                   .select("table", "key").distinct()
                   .join(visited.select("table", "key"), ["table", "key"], "left_anti"))
        reached = _checkpoint(reached)
        if reached.isEmpty():
            break
        visited = _checkpoint(visited.unionByName(reached.withColumn("depth", F.lit(depth))))
        frontier = reached
    return visited


def cascade_delete_counts(closure: DataFrame) -> DataFrame:
    """(table, rows) removed per table, plus a null-table row with the total."""
    per_table = closure.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
    total = closure.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(None).cast("string").alias("table"), "rows")
    return per_table.unionByName(total)


def surviving_rows(tables: Mapping[str, DataFrame], closure: DataFrame) -> dict[str, DataFrame]:
    """Each table without the rows in the closure; columns unchanged."""
    out = {}
    for name, df in tables.items():
        gone = closure.where(F.col("table") == name).select(F.col("key").alias("__gone"))
        out[name] = df.join(gone, df[KEY] == F.col("__gone"), "left_anti")
    return out


def cascade_delete(tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey],
                   seeds: DataFrame, path: str, run_id: str | None = None) -> DataFrame:
    """Write the surviving rows of every table to ``<path>/attempt=<run>``.

    The closure is computed completely before anything is written.  Each
    table is written as Parquet under a folder whose name starts with ``_``,
    which Spark's readers pass over, and that folder gets its final name only
    after all tables are written: a failed run leaves no readable table.
    Returns (table, rows): surviving rows per table, read back from the
    snapshot.
    """
    spark = next(iter(tables.values())).sparkSession
    closure = cascade_closure(tables, foreign_keys, seeds)
    run = run_id or uuid.uuid4().hex[:12]
    out, unfinished = (f"{path.rstrip('/')}/{kind}={run}" for kind in ("attempt", "_unfinished"))
    for name, df in surviving_rows(tables, closure).items():
        df.write.mode("errorifexists").parquet(f"{unfinished}/{name}")
    files.touch(spark, f"{unfinished}/_SUCCESS")
    files.rename(spark, unfinished, out)
    frames = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows") for name in tables]
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    return counts


def snapshot_path(spark: SparkSession, path: str) -> str | None:
    """The first completed snapshot under ``path``, if any."""
    return files.committed_attempt(spark, path)
