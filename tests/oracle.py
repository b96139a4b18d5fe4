"""Comparison of Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import glob
import json
import os
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of a folder as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(_canon(v) for v in value)
    if isinstance(value, float):
        return Decimal(repr(value)).normalize()
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def parse(text):
    """Parsed JSON in a comparable form: key order ignored, array order kept."""
    if text is None:
        return None
    return _canon(json.loads(text, parse_float=Decimal))


def canonical_rows(rows, json_columns=()):
    """Rows as sorted tuples, JSON columns parsed, numbers normalised."""
    out = []
    for row in rows:
        values = []
        for i, v in enumerate(row):
            if i in json_columns:
                values.append(parse(v))
            else:
                values.append(_canon(v))
        out.append(tuple(values))
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql, json_columns=()):
    """The Spark DataFrame and the SQL statement return the same rows."""
    got = canonical_rows([tuple(r) for r in spark_df.collect()], json_columns)
    want = canonical_rows(con.execute(sql).fetchall(), json_columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got: {str(g)[:2000]}\nwant: {str(w)[:2000]}"
