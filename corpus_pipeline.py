"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  All stages but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.llm import decontamination, jaccard_join, packing, queries, secrets, toxicity
from landbook.llm.sifting import possible
from landbook.llm.store import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = queries.toxicity_model(spark, folder)
    return docs.where(toxicity.score(F.col("text"), model) < queries.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one of the smallest id, of each group whose five-word shingles agree to 80 percent.

    Documents without words stay, and so do different texts of the same id.
    Of rows that repeat both id and text one stays.  Rows without an id are
    never chosen over others, and stay.
    """
    groups = stored(jaccard_join.jaccard_components(docs, words=5, percent=80)
                    .select(F.xxhash64("doc_id", "text_hash").alias("row"),
                            F.coalesce(F.col("component_id") != F.col("doc_id"), F.lit(False)).alias("dropped"))
                    .groupBy("row").agg(F.max("dropped").alias("dropped"), F.count("*").alias("copies"))
                    .where("dropped or copies > 1"), "near-duplicates")
    affected = possible(groups, "row")
    marked = docs.withColumn("__row", F.xxhash64("doc_id", F.xxhash64("text"))).withColumn(
        "__affected", affected(F.col("__row")))
    # Only rows that may go or repeat are shuffled.
    once = marked.where("__affected").join(groups.where("dropped").select(F.col("row").alias("__row")), "__row",
                                           "left_anti").dropDuplicates(["__row"])
    return marked.where("not __affected").select(docs.columns).unionByName(once.select(docs.columns))


def with_length(docs: DataFrame) -> DataFrame:
    """n_chars of texts that a stage has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that benchmark items share with them."""
    return with_length(decontamination.decontaminate(docs, queries.table(spark, folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials replaced by a mark."""
    return with_length(secrets.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack(docs, queries.tokenizer("word_bpe_49k.json"), queries.CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
