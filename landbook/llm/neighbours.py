"""Nearest vectors by Euclidean distance through an inverted multi-index.

Both halves of a vector are quantised by codebooks of their own, so k + k
centroids make k * k cells.  A query visits cells in the order of summed
distance, which a heap gives without sorting all pairs, until they hold enough
vectors; these are compared exactly.  Equal vectors are indexed once, with as
many ids as a result can show.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landbook.llm.store import stored

#: Vectors of a cell that one task compares; larger cells are cut.
SLICE = 4096


@dataclass(frozen=True)
class Settings:
    """sample: vectors that the codebooks are fitted to at most.

    visit: share of the indexed vectors that a query is compared with at
    least, and never with fewer than give all neighbours asked for.  Vectors without clusters need about half for a recall of 0.9,
    clustered ones far less.
    """

    centroids: int = 16
    sample: int = 20_000
    visit: float = 0.55
    rounds: int = 12
    seed: int = 5


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a and b."""
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def codebook(points: np.ndarray, s: Settings) -> np.ndarray:
    """Centroids by Lloyd's algorithm; a centroid that loses its points stays."""
    rng = np.random.default_rng(s.seed)
    distinct = np.unique(points, axis=0)
    centres = distinct[rng.permutation(len(distinct))[: s.centroids]]
    for _ in range(s.rounds):
        nearest = distances(points, centres).argmin(1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(0)
    return centres


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def nearest_cells(left: np.ndarray, right: np.ndarray, held: dict[int, int], visit: float) -> list[int]:
    """Cells by rising left + right distance until they hold ``visit`` vectors."""
    by_left, by_right = left.argsort(), right.argsort()
    heap, seen, cells, total = [(left[by_left[0]] + right[by_right[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and total < visit:
        _, i, j = heapq.heappop(heap)
        cell = int(by_left[i]) * len(right) + int(by_right[j])
        if cell in held:
            cells.append(cell)
            total += held[cell]
        for pair in ((i + 1, j), (i, j + 1)):
            if pair[0] < len(left) and pair[1] < len(right) and pair not in seen:
                seen.add(pair)
                heapq.heappush(heap, (left[by_left[pair[0]]] + right[by_right[pair[1]]], *pair))
    return cells


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of rows with an id whose vectors have finite components and are not zero.

    Vectors of another length than most take no part either.
    """
    v = F.col("v")
    fine = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & v.isNotNull()
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0))
    usual = fine.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("v") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, queries: str, k: int = 10, s: Settings = Settings(), id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, the neighbour's id and score (distance) of the k nearest rows found.

    queries is an SQL condition on ``id`` for the rows to search for.  A row
    is no neighbour of rows with its own id.  Ties go to the smaller id; with
    fewer than k candidates all are given.
    """
    spark = vectors.sparkSession
    fine = stored(usable(vectors, id_col, vector_col), "neighbours-vectors")
    kind = fine.schema["id"].dataType.simpleString()
    sample = fine.orderBy(F.xxhash64("id")).limit(s.sample).select("v").toArrow()["v"].to_pylist()
    out = f"query_id {kind}, `{id_col}` {kind}, score double"
    if not sample:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score double")
    books = [codebook(h, s) for h in halves(np.array(sample))]

    @F.pandas_udf("int")
    def cell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for v in batches:
            left, right = (distances(h, b).argmin(1) for h, b in zip(halves(np.stack(v)), books))
            yield pd.Series(left * len(books[1]) + right, dtype="int32")

    # Of equal vectors only the k + 1 smallest ids can be among the nearest to anything.
    copies = Window.partitionBy("v").orderBy("id")
    entries = stored(fine.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                     .select("id", "v", cell("v").alias("cell")), "neighbours-index")
    held = {r["cell"]: r["count"] for r in entries.groupBy("cell").count().collect()}
    # A query may meet itself among the vectors of its cells.
    enough = max(s.visit * sum(held.values()), k + 1)
    slices = {c: -(-n // SLICE) for c, n in held.items()}

    @F.pandas_udf("array<struct<cell:int,slice:int>>")
    def visited(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for v in batches:
            left, right = (distances(h, b) for h, b in zip(halves(np.stack(v)), books))
            yield pd.Series([[{"cell": c, "slice": i} for c in nearest_cells(a, b, held, enough)
                              for i in range(slices[c])] for a, b in zip(left, right)], dtype="object")

    @F.pandas_udf("int")
    def slice_of(cells: pd.Series, hashes: pd.Series) -> pd.Series:
        return (hashes % cells.map(slices)).astype("int32")

    def compare(key: tuple, asked: pa.Table, there: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if asked.num_rows and there.num_rows:
            ids = there["id"].to_numpy()
            at = np.stack(there["v"].to_numpy())
            for query, v in zip(asked["id"].to_pylist(), asked["v"].to_numpy()):
                far = np.sqrt(((at - v) ** 2).sum(1))
                own = ids != query
                best = np.lexsort((ids[own], far[own]))[:k]
                found[0] += [query] * len(best)
                found[1] += ids[own][best].tolist()
                found[2] += far[own][best].tolist()
        return pa.table([pa.array(found[0], there.schema.field("id").type),
                         pa.array(found[1], there.schema.field("id").type), pa.array(found[2], pa.float64())],
                        names=["query_id", id_col, "score"])

    asked = fine.where(queries).distinct().select("id", "v", F.explode(visited("v")).alias("at")).select(
        "id", "v", "at.cell", "at.slice")
    there = entries.withColumn("slice", slice_of("cell", F.pmod(F.xxhash64("id"), F.lit(1 << 30))))
    near = asked.groupBy("cell", "slice").cogroup(there.groupBy("cell", "slice")).applyInArrow(compare, out)
    order = Window.partitionBy("query_id").orderBy("score", id_col)
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
