"""Set rows aside whose key cannot be in a set of keys, without a shuffle.

The keys are marked in a bit field of fixed size that goes to every executor.
A row whose bit is not set has no key of the set; the others may have one and
go on to an exact join.  More keys than bits only mean that fewer rows are set
aside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def possible(keys: DataFrame, key: str):
    """A function from a column of longs to whether its value may be in column ``key`` of keys."""
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS))
    marks = keys.select(place(F.col(key)).alias("at")).select(
        F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 as int))").alias("bit"))
    words = marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    field = np.zeros(BITS // 64, "int64")
    field[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("boolean")
    def marked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for at in batches:
            at = at.to_numpy()
            yield pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    def test(column: Column) -> Column:
        return marked(place(column))

    return test
