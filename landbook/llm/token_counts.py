"""Count the byte-pair tokens of whole texts without producing token ids.

A word starts as one symbol per byte.  The adjacent pair of the lowest merge
rank is joined again and again; the pairs wait in a heap and the symbols form
a linked list, so a word of n bytes costs O(n log n).  Every merge removes one
symbol, hence tokens = initial symbols - merges.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries kept in a worker's memory; a full cache is emptied and filled anew.
CACHE_ENTRIES = 1_000_000


def space_free_parts(text: str) -> list[str]:
    """Cut a text at white space, where no token can cross.

    ``str.split`` also cuts at the separators U+001C to U+001F, which are
    ordinary characters to the tokenizer; such texts are cut at spaces only.
    """
    if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
        return text.split(" ")
    return text.split()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PartTokens(dict):
    """Maps a piece of text without white space to what its tokens give.

    Read from the JSON description of a byte-level BPE tokenizer that lower-
    cases, drops white space and marks word ends.  Subclasses say what a word
    and a special token give, starting from ``nothing``.
    """

    nothing: int | bytes

    def __init__(self, description: str):
        super().__init__()
        told = json.loads(description)
        self.words = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.cut = re.compile(f"({'|'.join(map(re.escape, self.special))})" if self.special else r"(?!)")
        self.by_word: dict[str, int | bytes] = {}

    def of_word(self, word: str) -> int | bytes:
        raise NotImplementedError

    def of_special(self, token_id: int) -> int | bytes:
        raise NotImplementedError

    def __missing__(self, part: str) -> int | bytes:
        given = self.nothing
        for text in self.cut.split(part):
            if text in self.special:
                given += self.of_special(self.special[text])
                continue
            # Lower case is taken letter by letter: no final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            for word in self.words.findall(text):
                known = self.by_word.get(word)
                if known is None:
                    known = self.by_word[word] = self.of_word(word)
                given += known
        self[part] = given
        return given

    def of_parts(self, text: str) -> Iterator[int | bytes]:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        if len(self.by_word) > CACHE_ENTRIES:
            self.by_word.clear()
        return map(self.__getitem__, space_free_parts(text))


class TokenCounter(PartTokens):
    """Numbers of tokens."""

    nothing = 0

    def __init__(self, description: str):
        super().__init__(description)
        model = json.loads(description)["model"]
        self.table = MergeTable(model["merges"], model["end_of_word_suffix"] or "")

    def of_word(self, word: str) -> int:
        return self.table.tokens(word.encode())

    def of_special(self, token_id: int) -> int:
        return 1

    def count(self, text: str) -> int:
        return sum(self.of_parts(text))


class MergeTable:
    """Merge ranks by pair of symbol numbers; numbers and pairs are plain integers."""

    def __init__(self, merges: list, suffix: str):
        number: dict[str, int] = {}
        of = lambda symbol: number.setdefault(symbol, len(number))
        self.first = [of(s) for s in byte_symbols()]
        self.last = [of(s + suffix) for s in byte_symbols()]
        #: pair -> (rank, number of the merged symbol)
        self.pairs: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.pairs[of(left) << 32 | of(right)] = (rank, of(left + right))

    def tokens(self, word: bytes) -> int:
        """Symbols that are left of a word once no pair can merge."""
        symbols = [*map(self.first.__getitem__, word)]
        end = len(symbols)
        symbols[-1] = self.last[word[-1]]
        pairs = self.pairs
        # An entry of the heap holds a rank and a position in one integer.
        waiting = []
        for i in range(end - 1):
            found = pairs.get(symbols[i] << 32 | symbols[i + 1])
            if found:
                waiting.append(found[0] << 32 | i)
        heapq.heapify(waiting)
        after = [*range(1, end + 1)]
        before = [*range(-1, end - 1)]
        merges = 0
        while waiting:
            entry = heapq.heappop(waiting)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right == end or symbols[left] < 0:
                continue
            found = pairs.get(symbols[left] << 32 | symbols[right])
            if not found or found[0] != entry >> 32:
                continue  # the pair has changed since it was put on the heap
            merges += 1
            merged = symbols[left] = found[1]
            symbols[right] = -1
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                found = pairs.get(merged << 32 | symbols[following])
                if found:
                    heapq.heappush(waiting, found[0] << 32 | left)
            previous = before[left]
            if previous >= 0:
                found = pairs.get(symbols[previous] << 32 | merged)
                if found:
                    heapq.heappush(waiting, found[0] << 32 | previous)
        return end - merges


def token_count(text: Column, description: str) -> Column:
    """Tokens of a text column as a long; null counts as the empty text."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(description)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(F.coalesce(text.cast("string"), F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    Null and empty texts have no bytes and no tokens.  Repeated rows are
    counted each; other columns are ignored whatever their names.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        description = f.read()
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias(id_col),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), description).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
