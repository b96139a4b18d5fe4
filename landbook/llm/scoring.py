"""Score texts with a hidden Markov language model trained on the corpus itself.

Hidden states emit word classes (by word ending), a class emits its words by
their corpus counts.  The states start from the corpus counts of neighbouring
classes.  Then Baum-Welch counts of every partition are added up, round by round
over all texts until the likelihood settles, and the scaled forward recursion
gives the exact likelihood of a text.  In large corpora rounds over a part of the
texts come first, which leaves fewer for all of them.

Documents are kept in blocks, each a row with a dictionary of its own.  Only
the dictionaries are shuffled by word to count the corpus; every block then
gets the counts of its own words back, so no task holds the whole vocabulary.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landbook.llm.store import stored

CLASSES = 1024
STATES = 8
#: Bytes of text after which a block ends.
BLOCK_BYTES = 8 << 20
#: Tokens that a forward-backward pass holds at once; longer texts take several, which hand on their states.
PASS_TOKENS = 400_000
#: Rounds that fit the first states to the counts of neighbouring classes.
PAIR_ROUNDS = 300
#: Steps after which a forward-backward pass scales its probabilities.
SCALED = 16
#: Training ends when a round raises the log likelihood by no more than this share.
SETTLED = 1e-5
#: The first rounds see one of so many texts, if these are enough; all the others see every text.
FIRST_SHARE, FIRST_TEXTS = 16, 1000
END = b""


def class_of(word: bytes) -> int:
    """0 for the end of a text, else a class shared by words with the same last three bytes."""
    return 1 + zlib.crc32(word[-3:]) % (CLASSES - 1) if word else 0


def blocks(docs: DataFrame) -> DataFrame:
    """docs (id, text, learn) as rows of many documents with numbered words.

    words, classes and counts describe the block's dictionary: hash, class
    and uses in documents to learn from.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, learn, tokens, size, id_type = [], [], [], 0, None

        def block() -> pa.RecordBatch:
            sizes = np.array([*map(len, tokens)], "int32")
            flat = np.concatenate(tokens)
            counts = np.bincount(flat[np.repeat(np.array(learn), sizes)], minlength=len(number))
            row = [pa.array([ids], pa.list_(id_type)), pa.array([learn]), pa.array([sizes.tobytes()]),
                   pa.array([flat.tobytes()]),
                   pa.array([np.fromiter(map(xxhash.xxh3_64_intdigest, number), "uint64", len(number)).view("int64")]),
                   pa.array([np.fromiter(map(class_of, number), "int32", len(number))]), pa.array([counts])]
            return pa.RecordBatch.from_arrays(row, ["ids", "learn", "sizes", "tokens", "words", "classes", "counts"])

        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text, use in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or "").encode("utf-8", "replace").lower().split()
                words.append(END)
                ids.append(doc)
                learn.append(use)
                tokens.append(np.fromiter(map(number.__getitem__, words), "int32", len(words)))
                size += sum(map(len, words)) + len(words)
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, learn, tokens, size = [], [], [], 0
                    number.clear()
        if ids:
            yield block()

    return docs.select("id", "text", "learn").mapInArrow(
        cut, f"ids array<{kind}>, learn array<boolean>, sizes binary, tokens binary, "
             "words array<bigint>, classes array<int>, counts array<bigint>")


@dataclass
class States:
    """first[s], move[s, s] and emit[class, s]: probabilities of the hidden Markov model."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def random(seed: int = 3) -> States:
        rng = np.random.default_rng(seed)
        emit = rng.uniform(0.5, 1.5, (CLASSES, STATES))
        return States(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES),
                      emit / emit.sum(0))

    @staticmethod
    def from_counts(counts: np.ndarray) -> States:
        """Probabilities from Baum-Welch counts, a little added to each."""
        first, move, emit = np.split(counts + 0.01, [STATES, STATES + STATES**2])
        move, emit = move.reshape(STATES, STATES), emit.reshape(CLASSES, STATES)
        return States(first / first.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    @staticmethod
    def from_pairs(pairs: np.ndarray) -> States:
        """States that explain how often class a stands before class b in pairs[a, b], by expectation and maximisation.

        An end is followed by the first word of a text.
        """
        # States that last, as topics and languages do, lead to a higher likelihood of whole texts.
        start = States.random()
        joint, emit = start.move / STATES, start.emit
        for _ in range(PAIR_ROUNDS):
            ratio = pairs / np.maximum(emit @ joint @ emit.T, 1e-300)
            before, after = ratio @ emit, ratio.T @ emit
            joint, uses = joint * (emit.T @ before), emit * (before @ joint.T + after @ joint)
            joint, emit = joint / joint.sum(), uses / np.maximum(uses.sum(0), 1e-300)
        move = joint * pairs.sum()
        first = (emit[0] * joint.sum(1)) @ (joint / np.maximum(joint.sum(1, keepdims=True), 1e-300))
        return States.from_counts(np.concatenate(
            [first / first.sum() * pairs[0].sum(), move.ravel(), (emit * move.sum(0)).ravel()]))

    def forward(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log likelihood of class sequences, longest first.

        At each step only the texts that are long enough take part.
        """
        column, starts, active = by_step(texts)
        scales = np.empty(len(column))
        alpha = None
        for start, n in zip(starts, active):
            emit = self.emit[column[start : start + n]]
            alpha = emit * (self.first if alpha is None else alpha[:n] @ self.move)
            scale = alpha.sum(1)
            alpha /= scale[:, None]
            scales[start : start + n] = scale
        scales_log = np.log(scales)
        return np.array([scales_log[starts[: len(text)] + k].sum() for k, text in enumerate(texts)])

    def expected(self, texts: list[np.ndarray]) -> np.ndarray:
        """Baum-Welch counts of class sequences, longest first, as one flat array, and last their log likelihood.

        A text longer than PASS_TOKENS comes alone.  Its parts share a token:
        the chances of the states there are handed on from part to part, first
        forwards, then backwards.
        """
        if len(texts[0]) <= PASS_TOKENS:
            return self.counted(texts)[0]
        parts = [texts[0][i : i + PASS_TOKENS + 1] for i in range(0, len(texts[0]) - 1, PASS_TOKENS)]
        entered = [None]
        state = self.first * self.emit[parts[0][0]]
        for part in parts[:-1]:
            for emit in self.emit[part[1:]]:
                state = state @ self.move * emit
                state /= state.sum()
            entered.append(state)
        total, onward = 0, None
        for part, enter in zip(reversed(parts), reversed(entered)):
            counts, onward = self.counted([part], enter, onward)
            total = total + counts
        return total

    def counted(self, texts: list[np.ndarray], enter: np.ndarray | None = None,
                onward: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Counts as in expected, and the relative chances of what follows the first token, by its state.

        enter has the chances of the states at the first token if an earlier
        part counted it, onward those of what follows the last one.
        Probabilities are relative to a class's mean over the states and
        scaled every SCALED steps, which keeps them in range.
        """
        column, starts, active = by_step(texts)
        mean = self.emit.mean(1)
        emit = (self.emit / mean[:, None])[column]
        alphas, betas, scales = np.empty_like(emit), np.ones_like(emit), np.ones(len(column))
        np.multiply(emit[: active[0]], self.first, out=alphas[: active[0]])
        if enter is not None:
            alphas[0] = enter
        if onward is not None:
            betas[-1] = onward
        for t in range(1, len(starts)):
            start, n, before = starts[t], active[t], starts[t - 1]
            alpha = np.matmul(alphas[before : before + n], self.move, out=alphas[start : start + n])
            alpha *= emit[start : start + n]
            if t % SCALED == 0:
                scales[start : start + n] = alpha.sum(1)
                alpha /= scales[start : start + n, None]
        back = np.ascontiguousarray(self.move.T)
        for t in range(len(starts) - 1, 0, -1):
            start, n, before = starts[t], active[t], starts[t - 1]
            later = emit[start : start + n]
            later *= betas[start : start + n]
            if t % SCALED == 0:
                # The scale of a step's betas is the same in all that is divided below.
                total = later.sum(1)[:, None]
                later /= total
                betas[start : start + n] /= total
            np.matmul(later, back, out=betas[before : before + n])
        follows = betas[0] / betas[0].sum()
        betas *= alphas
        whole = betas.sum(1)
        betas /= whole[:, None]
        last = np.array([starts[len(text) - 1] + k for k, text in enumerate(texts)])
        fresh = slice(0 if enter is None else 1, None)
        log = np.log(alphas[last].sum(1)).sum() + np.log(scales).sum() + np.log(mean)[column[fresh]].sum()
        # The row of the same text one step before.
        later = np.arange(active[0], len(column))
        earlier = alphas[later - np.repeat(active[:-1], active[1:])]
        earlier /= (whole * scales)[active[0] :, None]
        move = earlier.T @ emit[active[0] :] * self.move
        uses = np.stack([np.bincount(column[fresh], of_state[fresh], CLASSES)
                         for of_state in np.ascontiguousarray(betas.T)], 1)
        first = betas[: active[0]].sum(0) if enter is None else np.zeros(STATES)
        return np.concatenate([first, move.ravel(), uses.ravel(), [log]]), follows


def by_step(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first classes of all texts, then the second ones and so on; where each step starts, and its texts."""
    sizes = np.array([*map(len, texts)])
    active = len(texts) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    starts = np.cumsum(active) - active
    column = np.empty(sizes.sum(), "int64")
    for k, text in enumerate(texts):
        column[starts[: len(text)] + k] = text
    return column, starts, active


def in_passes(texts: list[np.ndarray]) -> Iterator[list[int]]:
    """Positions of the texts, longest first, in groups of about PASS_TOKENS; a longer text is alone."""
    group, size = [], 0
    for k in sorted(range(len(texts)), key=lambda k: -len(texts[k])):
        if group and size + len(texts[k]) > PASS_TOKENS:
            yield group
            group, size = [], 0
        group.append(k)
        size += len(texts[k])
    if group:
        yield group


def class_texts(tokens: pa.Scalar, sizes: pa.Scalar, classes: pa.Scalar) -> list[np.ndarray]:
    flat = classes.values.to_numpy()[np.frombuffer(tokens.as_py(), "int32")]
    return np.split(flat, np.cumsum(np.frombuffer(sizes.as_py(), "int32"))[:-1])


def neighbouring(corpus: DataFrame) -> np.ndarray:
    """How often each class stands before each other one in texts to learn from; ends stand before first words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, "int64")
        for batch in batches:
            for tokens, sizes, classes, learn in zip(*batch.columns):
                texts = [t for t, use in zip(class_texts(tokens, sizes, classes), learn.as_py()) if use]
                if texts:
                    # Every text ends with class 0, which thus stands before the next text.
                    flat = np.concatenate([[0], *texts])
                    total += np.bincount(flat[:-1] * CLASSES + flat[1:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["at", "n"])

    rows = (corpus.select("tokens", "sizes", "classes", "learn").mapInArrow(count, "at int, n bigint")
            .groupBy("at").agg(F.sum("n").alias("n")).toPandas())
    pairs = np.zeros(CLASSES**2)
    pairs[rows["at"].to_numpy("int64")] = rows["n"]
    return pairs.reshape(CLASSES, CLASSES)


def train(corpus: DataFrame, settled: float = SETTLED, part: DataFrame | None = None) -> States:
    """Baum-Welch rounds over all texts to learn from, until the likelihood settles.

    part has blocks of some of the texts, for rounds that come before.
    """
    pairs = neighbouring(corpus)
    if not pairs.any():  # nothing to learn from
        return States.random()
    states = States.from_pairs(pairs)
    if part is not None:
        states = settle(part, states, settled)
    return settle(corpus, states, settled)


def settle(corpus: DataFrame, states: States, settled: float) -> States:
    """The states after Baum-Welch rounds over the texts to learn from, until the likelihood settles."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + STATES**2 + CLASSES * STATES + 1)
        for batch in batches:
            for tokens, sizes, classes, learn in zip(*batch.columns):
                texts = [t for t, use in zip(class_texts(tokens, sizes, classes), learn.as_py()) if use]
                for group in in_passes(texts):
                    total += shared.value.expected([texts[k] for k in group])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "n"])

    before = -np.inf
    while True:
        shared = corpus.sparkSession.sparkContext.broadcast(states)
        rows = (corpus.select("tokens", "sizes", "classes", "learn").mapInArrow(counts, "at int, n double")
                .groupBy("at").agg(F.sum("n").alias("n")).toPandas().sort_values("at"))
        shared.unpersist()
        *total, log = rows["n"].to_numpy()
        states = States.from_counts(np.array(total))
        if log - before <= settled * abs(log):
            return states
        before = log


def score(docs: DataFrame, learn_from: str, id_col: str = "doc_id", text_col: str = "text",
          settled: float = SETTLED) -> DataFrame:
    """One row per row of docs: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    learn_from is an SQL condition for rows to learn from; rows for which it
    is null are held out.  Tokens are lower-cased words and an end; null and
    empty texts have the end only.  base_score is the text's log10 probability
    under add-one smoothed word counts, score that under the model.  Without
    rows to learn from every token is unknown.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(F.expr(learn_from), F.lit(False)).alias("learn"))
    corpus = stored(blocks(rows).withColumn("block", F.monotonically_increasing_id()), "scoring-blocks", True)
    part = stored(blocks(rows.where("learn").where(F.pmod(F.xxhash64("text"), F.lit(FIRST_SHARE)) == 0)),
                  "scoring-part", True)
    enough = (part.agg(F.sum(F.size("ids"))).first()[0] or 0) >= FIRST_TEXTS
    states = train(corpus, settled, part if enough else None)

    # Every word once per block; summing over a word's rows gives its corpus count.
    same = Window.partitionBy("word")
    entries = corpus.select("block", F.explode(F.arrays_zip("words", "classes", "counts")).alias("e"), ).select(
        "block", F.col("e.words").alias("word"), F.col("e.classes").alias("class"), F.col("e.counts").alias("n"))
    counted = stored(entries.select(
        "block", "word", "class", F.sum("n").over(same).alias("n"),
        (F.col("block") == F.min("block").over(same)).alias("first")), "scoring-words")
    by_class = counted.where("first and n > 0").groupBy("class").agg(
        F.sum("n").alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once")).toPandas()
    of_class = np.zeros((3, CLASSES))
    of_class[:, by_class["class"].to_numpy("int64")] = by_class[["n", "v", "once"]].to_numpy("float64").T
    kind = rows.schema["id"].dataType.simpleString()

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block, of rows sorted by block and word."""
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), *[pa.array([np.concatenate(x).tobytes()]) for x in zip(*held)]],
                ["block", "known_words", "known_counts"])

        block, held = None, []
        for batch in batches:
            of, word, n = (c.to_numpy() for c in batch.columns)
            for at in np.split(np.arange(len(of)), np.flatnonzero(np.diff(of)) + 1):
                if len(at):
                    if held and of[at[0]] != block:
                        yield row()
                        held = []
                    block = int(of[at[0]])
                    held.append((word[at], n[at]))
        if held:
            yield row()

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_class, v_class, once = of_class
        total, kinds = int(n_class.sum()), int(v_class.sum())
        # The share of words seen once estimates the share of words not seen yet.
        unseen = np.where(n_class > 0, (once + 0.5) / (n_class + 1), 1.0)
        for batch in batches:
            for ids, learn, sizes, tokens, words, classes, known_words, known_counts in zip(*batch.columns):
                words, group = words.values.to_numpy(), classes.values.to_numpy()
                place = np.searchsorted(np.frombuffer(known_words.as_py(), "int64"), words)
                count = np.frombuffer(known_counts.as_py(), "int64")[place]
                base = np.log10((count + 1) / (total + kinds + 1))
                in_class = np.log10(np.where(count > 0, (1 - unseen[group]) * count / np.maximum(n_class[group], 1),
                                             unseen[group]))
                flat = np.frombuffer(tokens.as_py(), "int32")
                size = np.frombuffer(sizes.as_py(), "int32")
                starts = np.cumsum(size) - size
                texts = class_texts(tokens, sizes, classes)
                model = np.add.reduceat(in_class[flat], starts)
                for some in in_passes(texts):
                    model[some] += shared.value.forward([texts[i] for i in some]) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array([not x for x in learn.as_py()]), pa.array(size, pa.int64()),
                     pa.array(np.add.reduceat((count > 0)[flat].astype("int64"), starts)),
                     pa.array(np.full(len(size), total)), pa.array(np.add.reduceat(base[flat], starts)),
                     pa.array(model)],
                    [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    shared = docs.sparkSession.sparkContext.broadcast(states)
    # Hashing the smaller side spares a sort of rows that each hold a whole block.
    known = (counted.select("block", "word", "n").repartition("block").sortWithinPartitions("block", "word")
             .mapInArrow(gathered, "block bigint, known_words binary, known_counts binary").hint("shuffle_hash"))
    return corpus.select("block", "ids", "learn", "sizes", "tokens", "words", "classes").join(known, "block").drop(
        "block").mapInArrow(scores, f"`{id_col}` {kind}, held_out boolean, n_tokens bigint, n_known bigint, "
                                    "train_tokens bigint, base_score double, score double")
