"""How text filters overlap: what each one removes in every order they can be applied in.

Every document is reduced to the set of filters that it fails.  Documents of a
part that fail the same filters form a cell; there are at most two to the power
of the number of filters in a part.  Each cell then folds over an array of all
orders and gives, for every step of every order, what that step does to it;
the cells of a part are merged by adding these up element by element.  So texts
are read once, and what is shuffled after that is small however many documents
there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.llm.words import words

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
STEPS = "array<struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">>"


def with_failures(docs: DataFrame) -> DataFrame:
    """docs with columns A to D, true where a filter fails, in place of the text.

    A: fewer than 200 words.  B: fewer than half of the words are different.
    C: more than 2 percent of the characters are capitals A-Z.  D: a sign that
    prose seldom has.
    """
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return docs.select(
        "*", (100 * capitals > 2 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D"),
        words(F.col("text")).alias("words")).drop("text").select(
        "*", (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B")).drop("words")


def mask(filters: str) -> Column:
    """Bit i is set where the i-th filter fails; each filter is a column of its name."""
    bits = [F.when(F.col(name), F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(filters)]
    return sum(bits[1:], bits[0])


def not_first(rows: DataFrame) -> DataFrame:
    """rows (doc_id, text_key, ...) with column E: a smaller doc_id has the same text.

    The smallest id of every text is joined back by id and text, a key that is
    all but unique, so a text of very many copies is spread over all tasks.
    Rows without an id are no copies, and nothing is a copy of them.
    """
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    return rows.join(first.withColumn("first", F.lit(True)), ["doc_id", "text_key"], "left").withColumn(
        "E", F.col("first").isNull() & F.col("doc_id").isNotNull())


def interactions(cells: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step.

    cells has part, mask, n, good and toxic (numbers of documents); several
    cells of a part may have the same mask.  The share of a filter ("shapley")
    is the number that it removes, added up over all orders: of the filters
    that a document fails, each comes first in equally many orders.
    """
    orders = ["".join(order) for order in permutations(filters)]
    bit = {name: 1 << i for i, name in enumerate(filters)}
    steps = F.array(*[F.array(*[F.lit(bit[name]) for name in order]) for order in orders])
    counts = lambda **values: F.struct(*[values[name].cast("long").alias(name) for name in COUNTS])
    some = lambda condition, n: F.when(condition, n).otherwise(F.lit(0))

    def one_order(cell: Column, order: Column) -> Column:
        """What each step of an order does to a cell; ``seen`` holds the filters applied before."""
        def step(done: Column, own: Column) -> Column:
            fails = cell["mask"].bitwiseAND(own) > 0
            removed_before = cell["mask"].bitwiseAND(done["seen"]) > 0
            removed = fails & ~removed_before
            return F.struct((done["seen"] + own).alias("seen"), F.concat(done["steps"], F.array(counts(
                kept=some(~fails & ~removed_before, cell["n"]), removed=some(removed, cell["n"]),
                redundant=some(fails & removed_before, cell["n"]), unique_fails=some(cell["mask"] == own, cell["n"]),
                good_lost=some(removed, cell["good"]), toxic_lost=some(removed, cell["toxic"]),
                shapley=some(fails, (F.lit(factorial(len(filters))) / F.bit_count(cell["mask"])) * cell["n"]),
            ))).alias("steps"))

        nothing = F.struct(F.lit(0).alias("seen"), F.array().cast(STEPS).alias("steps"))
        return F.aggregate(order, nothing, step, lambda done: done["steps"])

    whole = lambda cell: F.flatten(F.transform("orders", lambda order: one_order(cell, order)))
    add = lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in COUNTS])
    zeros = F.array_repeat(counts(**{name: F.lit(0) for name in COUNTS}), len(orders) * len(filters))
    parts = cells.groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in ("n", "good", "toxic")]).groupBy(
        "part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")).withColumn("orders", steps)
    merged = F.aggregate("cells", zeros, lambda total, cell: F.zip_with(total, whole(cell), add))
    at = F.col("at")
    return parts.select("part", F.posexplode(merged).alias("at", "counts")).select(
        "part", F.get(F.array(*map(F.lit, orders)), F.floor(at / len(filters)).cast("int")).alias("filter_order"),
        (at % len(filters) + 1).alias("step"), "counts.*")


def audit(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """Interactions of five filters over docs (doc_id, text and the column that names a row's part).

    The filters are those of ``with_failures`` and E: a smaller doc_id has the
    same text.  labels (doc_id, quality, toxic) may lack documents; of repeated
    labels any 1 counts.  Null texts and parts are empty; every row of docs
    counts, repeated ones too, and other columns are ignored.
    """
    rows = with_failures(docs.select(
        "doc_id", F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("text_key", F.unhex(F.md5(F.col("text").cast("binary")))))
    marked = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    cells = not_first(rows).withColumn("mask", mask("ABCDE")).join(marked, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return interactions(cells, "ABCDE")
