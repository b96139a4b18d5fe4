"""Find and remove passages of benchmark items in training documents.

The normalised words of the items are put into a generalised suffix automaton.
A document's words stream through it, which tells at every word how long a
match with some item ends there.  Ten matching words, or a whole shorter item,
are a hit.  Large sets of items are dealt into parts: the documents go through
the automaton of one part after another, and the hits of all parts are united.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and digits, and everything outside ASCII, of lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words of benchmark items that one automaton holds, in about 100 MB; a Python worker has one at a time.
MOST_WORDS = 200_000
FOUND = "n_words long, hits array<struct<first:int,last:int>>, items array<{item}>"


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class SuffixAutomaton:
    """All word sequences that occur in some item, with the windows that count as hits.

    window_of[state] names the state of the last ``window`` words, once so
    many match; whole_of[state] the nearest state at which a shorter item ends.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.number: dict[bytes, int] = {}
        ends: list[tuple[int, int]] = []
        passed: list[tuple[int, int]] = []
        for k, (_, words) in enumerate(items):
            state = 0
            for word in words:
                state = self.extend(state, self.number.setdefault(word, len(self.number)))
                passed.append((state, k))
            if 0 < len(words) < window:
                ends.append((state, k))
        self.ids = [item for item, _ in items]
        self.describe(passed, ends)

    def state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.link) - 1

    def split(self, parent: int, word: int) -> int:
        """The state reached from parent over word, for just the words that lead there from parent."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self.state(self.length[parent] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def extend(self, last: int, word: int) -> int:
        """Append a word after the state of an item's words so far."""
        if word in self.next[last]:
            return self.split(last, word)
        new = self.state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self.split(last, word)
        return new

    def describe(self, passed: list[tuple[int, int]], ends: list[tuple[int, int]]) -> None:
        """Note for each state which window or short item its longest match ends with."""
        states = sorted(range(len(self.link)), key=self.length.__getitem__)
        self.window_of = [-1] * len(states)
        self.whole_of = [-1] * len(states)
        whole: dict[int, set[int]] = {}
        for state, k in ends:
            # Only the state whose longest sequence is the whole item stands for it.
            whole.setdefault(state, set()).add(k)
        for state in states[1:]:
            above = self.link[state]
            if self.length[state] >= self.window:
                self.window_of[state] = state if self.length[above] < self.window else self.window_of[above]
            self.whole_of[state] = state if state in whole else self.whole_of[above]
        self.whole_items = whole
        self.window_items: dict[int, set[int]] = {}
        for state, k in passed:
            if self.window_of[state] >= 0:
                self.window_items.setdefault(self.window_of[state], set()).add(k)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Runs of hit words (first, last) in order and the items with a hit."""
        hits: list[list[int]] = []
        windows: set[int] = set()
        wholes: set[int] = set()
        state = matched = 0
        follow, link, length = self.next, self.link, self.length
        for at, word in enumerate(map(self.number.get, words)):
            if word is None:
                state = matched = 0
                continue
            while word not in follow[state]:  # every known word follows the first state
                state = link[state]
                matched = length[state]
            state = follow[state][word]
            matched += 1
            first = at + 1
            # The match may be shorter than the state's longest sequence.
            if matched >= self.window:
                windows.add(self.window_of[state])
                first = at - self.window + 1
            whole = self.whole_of[state]
            if whole >= 0 and length[whole] > matched:
                whole = self.whole_of[link[whole]]
            if whole >= 0:
                first = min(first, at - length[whole] + 1)
                while whole > 0:
                    wholes.add(whole)
                    whole = self.whole_of[link[whole]]
            if first <= at:
                while hits and hits[-1][0] >= first:
                    hits.pop()
                if hits and hits[-1][1] >= first - 1:
                    hits[-1][1] = at
                else:
                    hits.append([first, at])
        items = {k for w in windows for k in self.window_items[w]} | {k for w in wholes for k in self.whole_items[w]}
        return [tuple(h) for h in hits], items


def in_parts(items: Iterable[tuple[object, list[bytes]]], window: int, most: int) -> Iterator[list[tuple[object, bytes]]]:
    """Items, their words joined by spaces, in parts of at most ``most`` words.

    A longer item is cut into pieces that overlap, so that each of its windows
    lies in one of them; no piece is shorter than a window.
    """
    part, size = [], 0
    step = max(most - window, 0) + 1
    for item, words in items:
        for at in range(0, max(len(words) - window, 0) + 1, step):
            piece = words[at : at + step + window - 1]
            if part and size + len(piece) > most:
                yield part
                part, size = [], 0
            part.append((item, b" ".join(piece)))
            size += len(piece)
    if part:
        yield part


def united(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs in order, those that overlap or touch as one."""
    whole: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if whole and first <= whole[-1][1] + 1:
            whole[-1] = (whole[-1][0], max(last, whole[-1][1]))
        else:
            whole.append((first, last))
    return whole


def found(text: Column, benchmark: DataFrame, window: int = 10, item_col: str = "item_id",
          text_col: str = "text", cut: bool = False) -> Column:
    """A struct for a text column: n_words, hits (runs of hit words, from 0) and items with a hit.

    With cut, it also has rest, the text without its hit words (null if it has no
    hit), and texts are scanned a single time even if rows are then filtered by
    the result.  Otherwise Spark may scan them for the filter and again for the
    rows that are left, with another Python process for each.
    Null and empty texts have no words and no hits.  Items without words
    take no part; those without an id hit words but are not listed.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("text")).where(
        "text is not null")
    words = ((r["item"], words_of(r["text"])) for r in items.toLocalIterator())
    parts = [*map(benchmark.sparkSession.sparkContext.broadcast,
                  in_parts((i for i in words if i[1]), window, MOST_WORDS))]
    kind = benchmark.schema[item_col].dataType.simpleString()

    @F.pandas_udf(FOUND.format(item=kind) + (", rest string" if cut else ""))
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = held = None
        for texts in batches:
            sizes = [0] * len(texts)
            hits: list[list[tuple[int, int]]] = [[] for _ in sizes]
            ids: list[set] = [set() for _ in sizes]
            for part in parts or [None]:
                if automaton is None or held is not part:
                    automaton = None  # frees the last part's before the next is built
                    automaton = SuffixAutomaton([(i, t.split()) for i, t in part.value] if part else [], window)
                    held = part
                for k, t in enumerate(texts):
                    words = words_of(t)
                    runs, numbers = automaton.scan(words)
                    sizes[k] = len(words)
                    hits[k] += runs
                    ids[k].update(automaton.ids[n] for n in numbers if automaton.ids[n] is not None)
            hits = [*map(united, hits)]
            result = pd.DataFrame({"n_words": sizes,
                                   "hits": [[{"first": a, "last": b} for a, b in h] for h in hits],
                                   "items": [*map(sorted, ids)]})
            if cut:
                result["rest"] = pd.Series([without_words(t, h) if h else None for t, h in zip(texts, hits)],
                                           dtype="object")
            yield result

    # Spark doesn't copy a column into a filter if its function may give another result there.
    return (scan.asNondeterministic() if cut else scan)(text.cast("string"))


def without_words(text: str, runs: list[tuple[int, int]]) -> str:
    """The text without the given runs of words and what stands between their words."""
    raw = text.encode("utf-8", "replace")
    spans = [m.span() for m in WORD.finditer(raw.lower())]
    kept, at = [], 0
    for first, last in runs:
        kept.append(raw[at : spans[first][0]])
        at = spans[last][1]
    return b"".join([*kept, raw[at:]]).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_hit: float = 0.8,
                  item_col: str = "item_id", item_text_col: str = "text", text_col: str = "text") -> DataFrame:
    """docs with its own columns, hit passages cut out of the texts.

    Documents of which more than ``most_hit`` of the words are hit go as a
    whole.  Null and empty texts and texts without a hit stay as they are.
    """
    result = found(F.col(text_col), benchmark, window, item_col, item_text_col, cut=True)

    hit = F.aggregate("__found.hits", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    kept = docs.withColumn("__found", result).where(hit <= F.col("__found.n_words") * most_hit)
    return kept.withColumn(
        text_col, F.when(F.size("__found.hits") > 0, F.col("__found.rest")).otherwise(F.col(text_col))).drop("__found")
