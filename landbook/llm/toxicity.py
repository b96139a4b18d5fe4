"""Score texts for toxicity with subword-bag embeddings under a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, a text's
vector the mean over its distinct words, and two softmax outputs tell toxic from clean.
Vectors and outputs are trained together, so a misspelling that was never seen
is judged by the n-grams it shares with known words.  After training a word's
part in the outcome is one number, which each worker keeps per word.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.llm.store import stored

WORD = re.compile(r"[^\W_]+")
#: Characters of a word that form n-grams; longer runs are cut into words of this length.
WORD_CHARACTERS = 40
CACHE_ENTRIES = 1_000_000


@dataclass(frozen=True)
class Settings:
    """rows: toxic documents that are used for training at most, and a third of the clean ones.

    epochs: passes over the texts; small samples get more, so that there are ``steps`` batches at least.
    least_texts: of these, the number in which an n-gram must occur to get a vector.
    """

    rows: int = 1500
    least_texts: int = 6
    shortest: int = 3
    longest: int = 5
    buckets: int = 1 << 17
    dimensions: int = 8
    epochs: int = 10
    steps: int = 1000
    batch: int = 64
    rate: float = 0.2
    seed: int = 7


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters and digits."""
    words = WORD.findall(text.lower())
    if words and len(max(words, key=len)) > WORD_CHARACTERS:
        words = [w[i : i + WORD_CHARACTERS] for w in words for i in range(0, len(w), WORD_CHARACTERS)]
    return words


def ngrams(word: str, s: Settings) -> list[int]:
    """Buckets of a word's character n-grams, its ends marked, and of the word itself."""
    marked = f"<{word}>"
    grams = {marked[i : i + n] for n in range(s.shortest, s.longest + 1) for i in range(len(marked) - n + 1)}
    return [zlib.crc32(g.encode()) % s.buckets for g in sorted(grams | {marked})]


@dataclass
class Model:
    """bucket_logits: what an n-gram adds to the difference of the two outputs; bias: the rest."""

    bucket_logits: np.ndarray
    bias: float
    settings: Settings

    def word(self, word: str) -> float:
        return float(self.bucket_logits[ngrams(word, self.settings)].mean())

    def logit(self, text: str) -> float:
        words = set(words_of(text))
        return sum(map(self.word, words)) / max(1, len(words)) + self.bias


def train(texts: list[str], toxic: np.ndarray, prior: float, s: Settings = Settings()) -> Model:
    """Fit embeddings and outputs by mini-batches with per-weight step sizes.

    prior is the toxic share among all labelled rows.  A fifth of the texts is
    held back to calibrate the scores.
    """
    number: dict[str, int] = {}
    bags = []
    for text in texts:
        bag = dict.fromkeys(words_of(text))
        bags.append((np.array([number.setdefault(w, len(number)) for w in bag], dtype="int64"),
                     np.full(len(bag), 1 / max(1, len(bag)))))
    flat, size = array("i"), array("i")
    for word in number:
        grams = ngrams(word, s)
        flat.extend(grams)
        size.append(len(grams))
    flat, size = np.array(flat, "int32"), np.array(size, "int64")
    ends = np.cumsum(size)
    # N-grams of few texts only teach the texts themselves; they keep a vector of zeros.
    texts_of = np.zeros(s.buckets, "int64")
    for words, _ in bags:
        if len(words):
            texts_of[np.unique(np.concatenate([flat[ends[w] - size[w] : ends[w]] for w in words]))] += 1
    common = texts_of >= s.least_texts
    kept = common[flat]
    divisor = size
    size = np.bincount(np.repeat(np.arange(len(size)), size), kept, len(size)).astype("int64")
    flat = flat[kept]
    first = np.cumsum(size) - size

    rng = np.random.default_rng(s.seed)
    held_back, trained = np.split(rng.permutation(len(bags)), [len(bags) // 5])
    vectors = rng.normal(0, 0.1, (s.buckets, s.dimensions)) * common[:, None]
    outputs = rng.normal(0, 0.1, (s.dimensions, 2))
    bias = np.zeros(2)
    seen_vectors, seen_outputs, seen_bias = np.full(s.buckets, 1e-8), np.full((s.dimensions, 2), 1e-8), np.full(2, 1e-8)
    batches = max(1, -(-len(trained) // s.batch))
    for _ in range(max(s.epochs, -(-s.steps // batches))):
        order = rng.permutation(trained)
        for at in range(0, len(order), s.batch):
            rows = [i for i in order[at : at + s.batch] if len(bags[i][0])]
            if not rows:
                continue
            drawn = [bags[i] if toxic[i] else some_words(*bags[i], rng) for i in rows]
            words = np.concatenate([x for x, _ in drawn])
            share = np.concatenate([x for _, x in drawn])
            row = np.repeat(np.arange(len(rows)), [len(x) for x, _ in drawn])
            # One entry per n-gram of each distinct word of each text.
            n = size[words]
            entry = np.repeat(np.arange(len(words)), n)
            places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[words][entry]
            bucket, weight, text = flat[places], (share / divisor[words])[entry], row[entry]
            given = vectors[bucket] * weight[:, None]
            hidden = np.stack([np.bincount(text, given[:, k], len(rows)) for k in range(s.dimensions)], 1)
            logits = hidden @ outputs + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(rows)), toxic[rows]] -= 1
            step = chance @ outputs.T
            used, back = np.unique(bucket, return_inverse=True)
            change = np.stack([np.bincount(back, weight * step[text, k], len(used))
                               for k in range(s.dimensions)], 1)
            seen_vectors[used] += (change**2).mean(1)
            vectors[used] -= 10 * s.rate * change / np.sqrt(seen_vectors[used])[:, None]
            change = hidden.T @ chance
            seen_outputs += change**2
            outputs -= s.rate * change / np.sqrt(seen_outputs)
            change = chance.sum(0)
            seen_bias += change**2
            bias -= s.rate * change / np.sqrt(seen_bias)
    model = Model(vectors @ (outputs[:, 1] - outputs[:, 0]), float(bias[1] - bias[0]), s)
    return calibrated(model, [texts[i] for i in held_back], toxic[held_back], prior)


def calibrated(model: Model, texts: list[str], toxic: np.ndarray, prior: float) -> Model:
    """Scale and shift the logits so that they tell chances, by logistic regression on texts not trained on.

    The texts are weighted to have the toxic share ``prior``.
    """
    if not 0 < toxic.sum() < len(toxic):
        return model
    logits = np.array([model.logit(t) for t in texts])
    weight = np.where(toxic == 1, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean()))
    spread = logits.std() or 1.0
    x = np.stack([logits / spread, np.ones(len(logits))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method with a small ridge
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        slope = x.T @ (weight * (chance - toxic)) + 0.01 * line
        line -= np.linalg.solve((x * (weight * chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    scale = max(line[0], 1e-3) / spread
    return Model(model.bucket_logits * scale, float(model.bias * scale + line[1]), model.settings)


def some_words(words: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Part of a clean text's words, often few.

    A part of a clean text is clean as well, and short parts teach the model to
    judge ordinary words near zero each, not only in the mean of a long text.
    """
    n = int(np.exp(rng.uniform(np.log(min(4, len(words))), np.log(len(words) + 1))))
    kept = rng.choice(len(words), min(max(n, 1), len(words)), replace=False)
    return words[kept], share[kept] / share[kept].sum()


def fit(docs: DataFrame, labels: DataFrame, s: Settings = Settings(), id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on documents with a label of 0 or 1: up to s.rows toxic and 3 * s.rows clean texts, spread by hash.

    The sample is chosen by ids and hashes; only then are its texts read.
    Equal texts count once, as toxic if any of them is; null texts and labels
    are left out.  Without any labelled text every score is one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).cast("string").alias("text"))
    rows = stored(texts.select("id", "hash").join(known, "id"), "toxicity-labels")
    total = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not total:
        return Model(np.zeros(s.buckets), 0.0, s)
    distinct = rows.groupBy("hash").agg(F.max("toxic").alias("toxic"), F.min("id").alias("id"))
    chosen = distinct.where("toxic = 1").orderBy("hash").limit(s.rows).unionByName(
        distinct.where("toxic = 0").orderBy("hash").limit(3 * s.rows))
    # At most 4 * s.rows ids and hashes go to every executor.
    sample = texts.join(F.broadcast(chosen), ["id", "hash"]).select("hash", "toxic", "text")
    prior = total.get(1, 0) / sum(total.values())

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches).drop_duplicates("hash").sort_values("hash")
        model = train(rows["text"].tolist(), rows["toxic"].to_numpy("int64"), prior, s)
        yield pd.DataFrame({"logits": [model.bucket_logits], "bias": [model.bias]})

    # The sample is bounded, so one task can train on it and spares the driver's memory.
    model = sample.repartition(1).mapInPandas(trained, "logits array<double>, bias double").first()
    return Model(np.array(model["logits"]), model["bias"], s)


def score(text: Column, model: Model) -> Column:
    """Chance from 0 to 1 that a text is toxic; null and empty texts get that of the bias alone."""

    @F.pandas_udf("double")
    def chances(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            logits = []
            for t in texts:
                words = set(words_of(t))
                if len(known) > CACHE_ENTRIES:
                    known.clear()
                for w in words.difference(known):
                    known[w] = model.word(w)
                logits.append(sum(map(known.__getitem__, words)) / max(1, len(words)) + model.bias)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))), dtype="float64")

    return chances(F.coalesce(text.cast("string"), F.lit("")))
