"""Intermediate tables, kept where every executor can read them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from landbook.session import checkpoint_dir


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write df as Parquet to a new folder of the session's checkpoint folder and read it back.

    With large_rows, for rows of megabytes, each is written out at once.  Otherwise
    a writer first looks at its memory after a hundred rows.

    Later reads start from the files, so a lost executor costs no recomputation
    and Python work before this point runs once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.options(**({"parquet.block.row.count.limit": 1} if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
