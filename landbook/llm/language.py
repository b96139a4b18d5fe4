"""Identify the language of texts by piece probabilities, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass computes; training re-estimates the pieces by expectation and
maximisation over the same segmentations.  A worker keeps the outcome per
word, so a text costs one lookup a word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.llm.store import stored

WORD = re.compile(r"[^\W\d_]+")
#: Longest word that pieces are learned from; words of any length are scored whole.
LEARNED_CHARACTERS = 40
#: Places of words, counted over a batch of them, that are worked on at once.
PLACES = 200_000
#: Places after which probabilities are scaled, to keep them in range.
SCALED = 16
CACHE_ENTRIES = 1_000_000
UNDETERMINED = "und"
#: Probability that a language has a piece never seen in it, and a character outside the vocabulary.
RARE = 1e-7
#: Share of a language's piece probabilities that comes from weighing all segmentations alike.  Without it
#: the pieces that are whole words take all, and a word not seen in training tells little.
EVEN = 0.1


def public_pieces(model_path: str) -> list[str]:
    """Letter pieces of a sentencepiece vocabulary, word starts marked by a leading ▁."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {vocabulary.id_to_piece(i).lower() for i in range(vocabulary.get_piece_size())}
    return sorted(p for p in pieces if WORD.fullmatch(p.lstrip("▁")))


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def numbered(pieces: list[str]) -> dict[str, int]:
    return {p: i + 2 for i, p in enumerate(pieces)}


def in_batches(words: Iterable[str]) -> Iterator[list[str]]:
    """Words of similar length together, about PLACES places a batch."""
    batch: list[str] = []
    for word in sorted(words, key=lambda w: (len(w), w)):
        if batch and (len(batch) + 1) * (len(word) + 2) > PLACES:
            yield batch
            batch = []
        batch.append(word)
    if batch:
        yield batch


class Lattice:
    """All pieces of a batch of words: number[w, end, length - 1], 0 where no piece fits."""

    def __init__(self, words: list[str], numbers: dict[str, int], longest: int):
        self.size = np.array([len(w) + 1 for w in words])
        self.number = np.zeros((len(words), int(self.size.max()) + 1, longest), "int32")
        get, flat = numbers.get, self.number
        for k, word in enumerate(words):
            marked = "▁" + word
            for end in range(1, len(marked) + 1):
                for length in range(1, min(longest, end) + 1):
                    found = get(marked[end - length : end])
                    if found:
                        flat[k, end, length - 1] = found
                    elif length == 1:
                        flat[k, end, 0] = 1  # a character outside the vocabulary
        #: Lengths of the pieces that end at each place of any word.
        self.lengths = [np.flatnonzero(fits) + 1 for fits in self.number.any(0)]

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """alpha[w, end, language]: probability of all segmentations up to each place."""
        alpha = np.zeros((*self.number.shape[:2], chance.shape[1]))
        alpha[:, 0] = 1
        for end in range(1, alpha.shape[1]):
            for length in self.lengths[end]:
                alpha[:, end] += alpha[:, end - length] * chance[self.number[:, end, length - 1]]
        return alpha

    def logarithms(self, chance: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language: the forward pass, scaled for words of any length."""
        span = self.number.shape[2] + 1
        recent = np.zeros((span, len(self.size), chance.shape[1]))
        recent[0] = 1
        scale, out = np.zeros(recent.shape[1:]), np.zeros(recent.shape[1:])
        for end in range(1, self.number.shape[1]):
            now = np.zeros_like(scale)
            for length in self.lengths[end]:
                now += recent[(end - length) % span] * chance[self.number[:, end, length - 1]]
            recent[end % span] = now
            done = self.size == end
            out[done] = np.log(now[done]) + scale[done]
            if end % SCALED == 0:
                most = np.maximum(recent.max(0), 1e-300)
                recent /= most
                scale += np.log(most)
        return out

    def expected(self, chance: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, given count[w, language] of the words."""
        alpha = self.forward(chance)
        beta = np.zeros_like(alpha)
        rows = np.arange(len(self.size))
        beta[rows, self.size] = count / (alpha[rows, self.size] + 1e-300)
        uses = np.zeros_like(chance)
        for end in range(alpha.shape[1] - 1, 0, -1):
            for length in self.lengths[end]:
                piece = self.number[:, end, length - 1]
                onward = beta[:, end] * chance[piece]
                beta[:, end - length] += onward
                part = alpha[:, end - length] * onward
                for k in range(chance.shape[1]):
                    uses[:, k] += np.bincount(piece, part[:, k], len(chance))
        return uses


@dataclass
class Model:
    """chance[piece, language]; piece 0 fits nowhere and piece 1 is an unknown character."""

    languages: list[str]
    pieces: list[str]
    chance: np.ndarray
    prior: np.ndarray


def train(counts: dict[str, Counter], texts: dict[str, int], pieces: list[str], rounds: int = 4) -> Model:
    """Fit piece probabilities to the word counts of each language."""
    languages = sorted(counts)
    numbers, longest = numbered(pieces), max(map(len, pieces), default=1)
    words = [w for w in set().union(*counts.values()) if len(w) <= LEARNED_CHARACTERS]
    # A piece counts as the product of its characters at first, which weighs all segmentations of a word alike.
    chance = np.repeat(0.02 ** np.array([[0.0], [1.0], *([len(p)] for p in pieces)]), len(languages), axis=1)
    even = None
    batches = []
    for some in in_batches(words):
        batches.append((Lattice(some, numbers, longest), np.array([[counts[k][w] for k in languages] for w in some], "float64")))
    for _ in range(rounds if words else 0):
        chance[0] = 0
        uses = sum(lattice.expected(chance, count) for lattice, count in batches)
        uses[0] = 0
        share = uses / np.maximum(uses.sum(0), 1e-300)
        even = share if even is None else even
        chance = ((1 - EVEN) * share + EVEN * even) * (1 - RARE * len(uses)) + RARE
    chance[0] = 0
    chance[1] = RARE
    prior = np.array([texts[k] for k in languages], "float64")
    return Model(languages, pieces, chance, np.log(prior / prior.sum()) if languages else prior)


def fit(labelled: DataFrame, model_path: str, rows: int = 400, text_col: str = "text",
        lang_col: str = "lang", id_col: str = "doc_id") -> Model:
    """Train on up to ``rows`` different texts of each language, spread by hash.

    The sample is chosen by ids and hashes; only then are its texts read.  Rows
    without id, text or language are left out.
    """
    known = labelled.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("hash"),
        F.col(text_col).cast("string").alias("text")).where("id is not null and text is not null and lang is not null")
    hashes = stored(known.groupBy("lang", "hash").agg(F.min("id").alias("id"), F.count("*").alias("n")), "language-texts")
    texts = {r["lang"]: r["n"] for r in hashes.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    counts = {}
    for lang in texts:
        chosen = hashes.where(F.col("lang") == lang).orderBy("hash").limit(rows).select("lang", "hash", "id")
        # At most ``rows`` ids and hashes go to every executor.
        sample = known.join(F.broadcast(chosen), ["lang", "hash", "id"]).select("hash", "text").toPandas()
        counts[lang] = Counter()
        for text in sample.drop_duplicates("hash")["text"]:
            counts[lang].update(words_of(text))
    return train(counts, texts, public_pieces(model_path))


def identify(text: Column, model: Model) -> Column:
    """struct<lang_pred, score>: the likeliest language and its posterior probability.

    Texts that are null or have no letter, and all texts if nothing was
    learned, are UNDETERMINED with a score of 0.  Ties go to the first
    language in order.
    """

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers, longest = numbered(model.pieces), max(map(len, model.pieces), default=1)
        place: dict[str, int] = {}
        table = np.zeros((1 << 16, len(model.languages)))
        for texts in batches:
            names, scores = [], []
            for t in texts:
                words = words_of(t)
                if not words or not model.languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                new = list(set(words).difference(place))
                if new:
                    if len(place) + len(new) > CACHE_ENTRIES:
                        place.clear()
                        new = list(set(words))
                    while len(place) + len(new) > len(table):
                        table = np.concatenate([table, np.zeros_like(table)])
                    for some in in_batches(new):
                        table[len(place) : len(place) + len(some)] = Lattice(some, numbers, longest).logarithms(model.chance)
                        place.update(zip(some, range(len(place), len(place) + len(some))))
                total = table[np.fromiter(map(place.__getitem__, words), "int64", len(words))].sum(0) + model.prior
                best = int(total.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return languages(F.coalesce(text.cast("string"), F.lit("")))
