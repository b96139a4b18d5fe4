"""The operators of this package applied to the tables of a folder.

Each function reads whole tables from ``<folder>/<table>.parquet`` and returns
one row per document, page or neighbour.  Tokenizer files lie in the folder
that the environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.llm import (decontamination, filter_audit, language, line_frequency, neighbours, packing,
                          scoring, secrets, token_counts, toxicity, warc)
from landbook.session import checkpoint_dir

#: Sequence length of the model that is trained on the corpus.
CAPACITY = 2048
#: Score from which a text counts as toxic.
TOXIC = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Fold of a document by its id, so that copies of a table split alike."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def hexed(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def toxicity_model(spark: SparkSession, folder: str, held_out: int = 2) -> toxicity.Model:
    """Trained on the labelled documents outside one of four folds."""
    return toxicity.fit(table(spark, folder, "documents").where(fold(4) != held_out), table(spark, folder, "labels"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1: toxic) of every document."""
    score = toxicity.score(F.col("text"), toxicity_model(spark, folder))
    return table(spark, folder, "documents").select(
        "doc_id", (fold(4) == 2).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), CAPACITY)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), CAPACITY)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives written from all pages hold: a response or a revisit for each page."""
    pages = table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    archive = f"{checkpoint_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    return warc.archive(pages, archive).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside one of five folds."""
    docs = table(spark, folder, "documents")
    model = language.fit(docs.where(fold(5) != 0), tokenizer("piece_bpe_32k.model"))
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"),
                       language.identify(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(table(spark, folder, "embeddings"), "id % 100 = 0")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.found(F.col("text"), table(spark, folder, "benchmark"))
    hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    ids = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return table(spark, folder, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        hexed(ids).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of credentials in every document."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.concat_ws(":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))
    listed = lambda found: F.array_join(F.transform(found, place), ",")
    patterns = F.filter("found", lambda s: s["kind"] != "random")
    return table(spark, folder, "documents").select("doc_id", secrets.spans(F.col("text")).alias("found")).select(
        "doc_id", count("assign"), count("access"), count("hex"), hexed(listed(patterns)).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model learned outside one of seven folds."""
    return scoring.score(table(spark, folder, "documents"),
                         "pmod(crc32(cast(cast(doc_id as string) as binary)), 7) != 2")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in every order."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it keeps enough text without lines that its source repeats."""
    return line_frequency.line_rules(table(spark, folder, "documents"))
