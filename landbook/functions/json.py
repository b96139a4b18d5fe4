"""JSON rendering of report nodes.

A node is ``{"id": <long>, "attributes": {...}}``.  Most reports keep nodes as
typed structs whose field names are the output labels, and render the whole
tree once with ``to_json``.  Nodes whose keys depend on the row (a party's
document-type label) cannot be a struct; they are assembled from JSON text
fragments, each produced by ``to_json`` so that escaping stays Spark's.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def render(col: Column | str) -> Column:
    """JSON text of a struct or array, with null fields written as null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(c, KEEP_NULLS)


class Raw:
    """A value that is already JSON text and is embedded unchanged."""

    def __init__(self, col: Column):
        self.col = col


def scalar(col: Column) -> Column:
    """JSON text of one value: strings quoted and escaped, null as null."""
    return _inner(F.to_json(F.array(col), KEEP_NULLS))


def _inner(text: Column) -> Column:
    """Text without its first and last character: '[x]' -> 'x', '{a}' -> 'a'."""
    return F.substring(text, F.lit(2), F.length(text) - 2)


def key(label: str | Column) -> Column:
    """A quoted, escaped JSON key followed by ':'."""
    if isinstance(label, str):
        return F.lit(json.dumps(label, ensure_ascii=False) + ":")
    return F.concat(scalar(label), F.lit(":"))


def obj(items: Sequence[tuple[str | Column, Column | Raw]]) -> Column:
    """JSON object text from (key, value) pairs, in the given order.

    Runs of plain typed values with literal keys are rendered by one
    ``to_json(struct(...))``; ``Raw`` values and computed keys are spliced in.
    """
    pieces: list[Column] = []
    run: list[Column] = []

    def flush():
        if run:
            pieces.append(_inner(render(F.struct(*run))))
            run.clear()

    for label, value in items:
        if isinstance(label, str) and not isinstance(value, Raw):
            run.append(value.alias(label))
            continue
        flush()
        text = value.col if isinstance(value, Raw) else scalar(value)
        pieces.append(F.concat(key(label), text))
    flush()
    return F.concat(F.lit("{"), F.concat_ws(",", *pieces), F.lit("}"))


def node_text(node_id: Column, attributes: Column) -> Column:
    """``{"id":..,"attributes":..}`` from an id and attribute object text."""
    return F.concat(F.lit('{"id":'), node_id.cast("string"), F.lit(',"attributes":'),
                    attributes, F.lit("}"))


def array_text(nodes: Column) -> Column:
    """JSON array text from an array of (id, json) structs, sorted by id."""
    ordered = F.array_sort(nodes)
    return F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda n: n["json"]), ","),
                    F.lit("]"))
