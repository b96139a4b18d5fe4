"""Words of a text as a column: runs of characters that are no ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """Words in their order; none for an empty text."""
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value worked out once, however often body reads it.

    The optimizer may copy a column's expression to where it is read; inside a
    function over an array that would repeat it for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
