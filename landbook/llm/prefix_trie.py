"""Trie of the turns that conversations begin with, for sharing work between them.

A node is a sequence of turns that at least one conversation starts with.  The
text of a sequence is told by a digest that is chained from turn to turn.
Conversations are grouped by the digests at the ends of blocks of turns first.
Where all conversations that reach a block go through it alike, the turns
inside it have the block's members, and nothing more is shuffled for them.
Only in blocks where siblings part are the single turns grouped, one row per
different block instead of one per conversation.

Every node belongs to its smallest member.  The nodes of a conversation are
the end of its path, so sums over subtrees need one row per conversation and
node above that end, never pairs of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landbook.llm.store import stored
from landbook.llm.words import words

#: Turns of a block.
BLOCK = 4
#: Range of ids whose list is built in one piece.
SPAN = 10_000


def paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (digest of the first 0, 1, ... turns) and n_words of each turn, one row per conversation."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    digest = F.md5(F.concat(F.md5(text("role").cast("binary")), F.md5(text("text").cast("binary"))).cast("binary"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct(
        F.col("turn").alias("turn"), text("role").alias("role"), digest.alias("digest"),
        F.size(words(text("text"))).alias("n_words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    chain = F.aggregate("turns", F.array(F.lit("")), lambda path, turn: F.concat(path, F.array(
        F.md5(F.concat(F.element_at(path, -1), turn["digest"]).cast("binary")))))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", chain.alias("path"), F.col("turns.n_words").alias("n_words"))


def distinct_nodes(known: DataFrame, block: int) -> DataFrame:
    """node, parent, depth, n_words, n_convs and least (smallest member) of every node."""
    length = F.size("n_words")
    ends = F.array_distinct(F.transform(F.sequence(F.lit(0), F.ceil(length / block).cast("int")),
                                        lambda k: F.least(k * block, length)))
    blocks = known.select("conv_id", "path", F.explode(ends).alias("end")).groupBy(
        F.get("path", F.col("end")).alias("node"), "end").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
    # The blocks of one smallest member follow each other; the first hangs on a node of another conversation.
    before = F.lag("n").over(Window.partitionBy("least").orderBy("end"))
    parted = blocks.select("least", "end", "n", F.coalesce(before != F.col("n"), F.lit(True)).alias("parted"))
    start = F.when(F.col("end") == 0, 0).otherwise(F.floor((F.col("end") - 1) / block).cast("int") * block + 1)
    rows = stored(parted.join(known, F.col("least") == F.col("conv_id")).select(
        "least", "n", "parted", "path", "n_words", F.explode(F.sequence(start, "end")).alias("depth")).select(
        F.get("path", F.col("depth")).alias("node"), F.get("path", F.col("depth") - 1).alias("parent"), "depth",
        F.coalesce(F.get("n_words", F.col("depth") - 1), F.lit(0)).alias("n_words"), "n", "least", "parted"), "trie-turns")
    merged = rows.where("parted").groupBy("node", "parent", "depth", "n_words").agg(
        F.sum("n").alias("n_convs"), F.min("least").alias("least"))
    return merged.unionByName(rows.where("not parted").select(
        "node", "parent", "depth", "n_words", F.col("n").alias("n_convs"), "least"))


def ends(known: DataFrame) -> DataFrame:
    """node and ends_sha256, the digest of the ids of the conversations that end there, in order.

    Ids are listed by ranges first; a task then reads the pieces of a node one
    after the other and never holds more than one.
    """
    pieces = known.select(F.element_at("path", -1).alias("node"), "conv_id").groupBy(
        "node", F.floor(F.col("conv_id") / SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at == node:
                    digest.update(b",")
                else:
                    if digest is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)],
                                             ["node", "ends_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "span").select("node", "ids").mapInArrow(
        digests, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per node of the trie of turns (conv_id, turn, role, text).

    Columns: conv_id, the smallest conversation that starts with the node's
    turns; depth, their number; parent_conv_id, the parent's conv_id;
    n_convs, conversations that start so; n_children; n_leaves, nodes without
    children in the subtree; saved_tokens, the words that need not be read
    again in the subtree when shared turns are read once; ends_sha256, of the
    ids of conversations that are complete here.

    Turns are taken in order of ``turn``, null first, then of role and text
    digest.  Null roles and texts are empty; rows without conv_id are left
    out; repeated rows are repeated turns.  ``conversations`` may name further
    ids, which have no turns.  Without any conversation there is no node, not
    even the root.  The digests of a conversation's turns, not their texts,
    are held in one row.
    """
    known = stored(paths(turns, conversations), "trie-paths")
    nodes = stored(distinct_nodes(known, block), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    upward = Window.partitionBy("least").orderBy(F.desc("depth"))
    none = F.lit(0).cast("long")
    saved = F.sum((F.col("n_convs") - 1) * F.col("n_words")).over(upward)
    leaves = F.max((F.col("n_children") == 0).cast("long")).over(upward)
    chains = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", none)).select(
        "*", saved.alias("saved"), leaves.alias("leaves"), F.lead("depth").over(upward).isNull().alias("first")), "trie-chains")

    # What a conversation's own nodes add up to counts for all nodes above them as well.
    tops = chains.where("first and depth > 0 and (saved > 0 or leaves > 0)").select("least", "depth", "saved", "leaves")
    above = tops.join(known, F.col("least") == F.col("conv_id")).select(
        F.explode(F.slice("path", F.lit(1), F.col("depth"))).alias("node"), "saved", "leaves").groupBy("node").agg(
        F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))

    joints = chains.where("first and depth > 0").select("node", "parent")
    owners = chains.where("n_children > 0").select(F.col("node").alias("parent"), F.col("least").alias("parent_conv_id"))
    hung = joints.join(owners, "parent").select("node", "parent_conv_id")
    return chains.join(above, "node", "left").join(hung, "node", "left").join(ends(known), "node", "left").select(
        F.col("least").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.when(F.col("first"), F.col("parent_conv_id")).otherwise(F.col("least")).alias("parent_conv_id"),
        "n_convs", "n_children", (F.col("leaves") + F.coalesce("more_leaves", none)).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", none)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
