"""Nesting child nodes under their parents.

A report is a tree built bottom-up: children are grouped by their parent key
into an id-ordered list, and the list is attached to the parent with a left
join, an absent list becoming ``[]``.  Grouping first and joining second keeps
sibling lists from multiplying each other, and the grouped side leaves the
aggregation already hash-partitioned on the parent key, so the join shuffles
only the parent side.

Nodes come in two forms: typed structs ``(id, attributes)`` rendered once at
the end, or JSON text for nodes with row-dependent keys (``text=True``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from landbook.functions import json as J


def node(node_id: Column | str, attributes: Sequence[tuple[str, Column]]) -> Column:
    """Typed node ``struct(id, attributes struct(label -> value, ...))``."""
    nid = F.col(node_id) if isinstance(node_id, str) else node_id
    attrs = F.struct(*[value.alias(label) for label, value in attributes])
    return F.struct(nid.cast("long").alias("id"), attrs.alias("attributes"))


def nest(children: DataFrame, keys: str | Sequence[str], node_col: str, name: str,
         text: bool = False) -> DataFrame:
    """Group child nodes by parent key(s) into an id-ordered list.

    Typed nodes sort as structs: by id, then by their other fields, so
    repeated children (same id) have a stable order too.  Text nodes carry
    ``(id, json)`` pairs and become one JSON array text.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if text:
        pairs = F.collect_list(F.struct(F.col(node_col + "_id").alias("id"),
                                        F.col(node_col).alias("json")))
        agg = J.array_text(pairs).alias(name)
    else:
        agg = F.array_sort(F.collect_list(F.col(node_col))).alias(name)
    return children.groupBy(*keys).agg(agg)


def attach(parents: DataFrame, nested: DataFrame, parent_keys: str | Sequence[str],
           name: str, child_keys: str | Sequence[str] | None = None,
           text: bool = False) -> DataFrame:
    """Left-join a nested list onto its parents; missing lists become empty."""
    parent_keys = [parent_keys] if isinstance(parent_keys, str) else list(parent_keys)
    child_keys = parent_keys if child_keys is None else (
        [child_keys] if isinstance(child_keys, str) else list(child_keys))
    renamed = nested
    tmp = [f"__k{i}" for i in range(len(child_keys))]
    for src, dst in zip(child_keys, tmp):
        renamed = renamed.withColumnRenamed(src, dst)
    cond = [F.col(p) == F.col(t) for p, t in zip(parent_keys, tmp)]
    joined = parents.join(renamed, cond, "left").drop(*tmp)
    if text:
        filled = F.coalesce(F.col(name), F.lit("[]"))
    else:
        dtype = nested.schema[name].dataType
        filled = F.coalesce(F.col(name), F.array().cast(dtype))
    return joined.withColumn(name, filled)


def empty_list(element_type: str | None = None, text: bool = False) -> Column:
    """An empty list of nodes, for a child list whose source table is absent.

    ``element_type`` is the node type as a DDL string, so that the list has
    the same type as a filled one would.
    """
    if text:
        return F.lit("[]")
    if element_type is None:
        return F.array().cast(ArrayType(StringType()))
    return F.array().cast(f"array<{element_type}>")


def among(df: DataFrame, column: str, ids: DataFrame | None) -> DataFrame:
    """Rows whose ``column`` is one of ``ids`` (one column); all rows without ``ids``."""
    if ids is None:
        return df
    return df.join(ids.toDF(column), column, "left_semi")


def left_join_spread(left: DataFrame, right: DataFrame, key: str, spread: str) -> DataFrame:
    """``left.join(right, key, "left")`` for a key that is often null.

    A hash shuffle sends every null key to the same partition, so a column
    that is null in most rows (a record's group, a unit's valuation) would
    give one task most of the data.  Null keys are replaced, in the join
    condition only, by ``-spread - 1``, a distinct negative value per row
    (``spread`` is a positive id of the left row); keys are positive
    surrogate ids, so these rows still match nothing and keep null right
    columns, but they spread over all partitions.
    """
    tmp = f"__{key}"
    r = right.withColumnRenamed(key, tmp)
    probe = F.coalesce(F.col(key), -F.col(spread).cast("long") - 1)
    return left.join(r, probe == F.col(tmp), "left").drop(tmp)
