"""Pack tokenised documents into training sequences of a fixed capacity.

Hierarchical residual packing: each partition packs its own pieces best-fit,
longest first, and puts out the sequences that are nearly full.  The others
travel on as items of their own; partitions are merged by eights and pack them
again, until one task has held all that is left or a whole round joins nothing.
A row is a sequence with its members, of which there are at most ``capacity``.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landbook.llm.store import stored
from landbook.llm.token_counts import PartTokens, byte_symbols

FIELDS = ["id", "piece", "start", "length", "ids_crc32"]
#: A sequence with so few free places is put out before the last round.
NEARLY_FULL = 4
#: Partitions that are merged into one from round to round.
FAN_IN = 8
#: Underfull sequences that one task packs.
TASK_BINS = 50_000
#: A round that joins a smaller share of the sequences is the last.
LEAST_GAIN = 0.001


class TokenIds(PartTokens):
    """Token ids as little-endian unsigned 32-bit integers."""

    nothing = b""

    def __init__(self, description: str):
        super().__init__(description)
        self.model = Tokenizer.from_str(description).model
        self.symbols = byte_symbols()

    def of_word(self, word: str) -> bytes:
        shown = "".join(map(self.symbols.__getitem__, word.encode()))
        return b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(shown))

    def of_special(self, token_id: int) -> bytes:
        return token_id.to_bytes(4, "little")

    def encode(self, text: str) -> bytes:
        return b"".join(self.of_parts(text))


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of positions: each item, longest first, joins the fullest group that has room."""
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []  # the keys of by_room, ascending
    groups: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        at = bisect.bisect_left(rooms, sizes[i])
        if at == len(rooms):
            group, room = len(groups), capacity
            groups.append([])
        else:
            room = rooms[at]
            group = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        groups[group].append(i)
        room -= sizes[i]
        if room:
            if room not in by_room:
                by_room[room] = []
                bisect.insort(rooms, room)
            by_room[room].append(group)
    return groups


def packed(members: pa.StructArray, counts: np.ndarray, capacity: int) -> Iterator[pa.RecordBatch]:
    """Join sequences best-fit and give them as rows; counts has the members of each, in order."""
    lengths = members.field("length").to_numpy(zero_copy_only=False)
    firsts = np.cumsum(counts) - counts
    used = np.add.reduceat(lengths, firsts) if len(counts) else counts
    groups = best_fit(used.tolist(), capacity)
    for at in range(0, len(groups), 10_000):
        some = groups[at : at + 10_000]
        order = np.concatenate([np.arange(firsts[i], firsts[i] + counts[i]) for g in some for i in g])
        ends = np.cumsum([sum(counts[i] for i in g) for g in some])
        full = np.array([sum(used[i] for i in g) for g in some])
        fields = [members.field(k).take(pa.array(order)) for k in range(len(FIELDS))]
        places = np.cumsum(lengths[order]) - lengths[order]
        starts = np.concatenate([[0], ends[:-1]])
        places -= np.repeat(places[starts], ends - starts)
        laid = pa.StructArray.from_arrays([*fields, pa.array(places)], [*FIELDS, "offset"])
        rows = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), laid)
        yield pa.RecordBatch.from_arrays([pa.array(capacity - full > NEARLY_FULL), rows], ["open", "members"])


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    A document's ids are those of its text and then ``end_id``.  Only longer
    documents are cut, into pieces of ``capacity`` ids.  Null and empty texts
    are one piece holding the end id.  Repeated rows and null ids are packed
    like any other row; further columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        description = f.read()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = ("open boolean, members array<struct<id:" + docs.schema["id"].dataType.simpleString()
              + ",piece:int,start:bigint,length:bigint,ids_crc32:bigint,offset:bigint>>")
    end = end_id.to_bytes(4, "little")

    def cut_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(description)
        parts = []
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = tokens.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append(at // (4 * capacity))
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            parts.append(pa.StructArray.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))], FIELDS))
        if parts:
            members = pa.concat_arrays(parts)
            yield from packed(members, np.ones(len(members), "int64"), capacity)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [batch.column(1) for batch in batches if batch.num_rows]
        if lists:
            members = pa.concat_arrays([x.flatten() for x in lists])
            counts = np.concatenate([x.value_lengths().to_numpy(zero_copy_only=False) for x in lists])
            yield from packed(members, counts.astype("int64"), capacity)

    level = stored(docs.mapInArrow(cut_and_pack, schema), "packing")
    levels = [level.where("not open")]
    rest = level.where("open")
    left = rest.count()
    tasks = -(-left // TASK_BINS)
    while left:
        merged = stored(rest.repartition(tasks).mapInArrow(pack_again, schema), "packing")
        joined = left - merged.count()
        if tasks == 1 or joined < left * LEAST_GAIN:
            levels.append(merged)
            break
        levels.append(merged.where("not open"))
        rest = merged.where("open")
        left = rest.count()
        tasks = max(-(-tasks // FAN_IN), -(-left // TASK_BINS))
    return numbered(levels, id_col)


def numbered(levels: list[DataFrame], id_col: str) -> DataFrame:
    """Number the sequences of all rounds and give a row for each member."""
    rows = None
    for number, level in enumerate(levels):
        # The function's own numbers stay below 2^55.
        # They are given before the members become rows.
        part = level.select((F.monotonically_increasing_id() + F.lit(number << 55)).alias("sequence_id"), "members")
        part = part.select("sequence_id", F.explode("members").alias("m"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.select(F.col("m.id").alias(id_col), "m.piece", "m.start", "m.length", "m.ids_crc32",
                       "sequence_id", "m.offset")
