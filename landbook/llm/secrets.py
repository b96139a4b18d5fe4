"""Find credentials in texts: by fixed patterns, and by how random a string looks.

Strings of 20 or more characters of a code alphabet are tested.  Their encoding
is inferred from the characters in use.  A string stays a suspect if it passes
for random under it: uniform letters (chi-squared), as many runs of the upper
and lower half of the alphabet as chance gives, and no correlation between
neighbours.  How much less likely its pairs of neighbours are in ordinary text
than in random strings of the encoding bounds the chance that ordinary text
looks like it.  The Benjamini-Hochberg procedure over all strings tested in a
text, weighted by length, then bounds the share of false finds among the spans
reported.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names before an assigned credential.
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("hex upper", "0123456789ABCDEF"),
    ("small letters", "abcdefghijklmnopqrstuvwxyz"),
    ("capitals", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base36 upper", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("letters", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base62", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "+/-_0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
)
ENCODINGS = tuple((name, {c: i for i, c in enumerate(alphabet)}) for name, alphabet in ENCODINGS)
#: A string is not random if one test gives a smaller chance.
LEAST_CHANCE = 0.001
#: Assumed shares of small letters, capitals, digits and signs after each of them in names, paths and words.
NEXT_KIND = ((0.90, 0.02, 0.02, 0.06), (0.40, 0.50, 0.02, 0.08), (0.10, 0.05, 0.70, 0.15), (0.70, 0.15, 0.10, 0.05))
#: Half bits (base 36) that each letter, a to z, costs after a row's letter in words of European languages:
#: pairs in the pieces of a public multilingual vocabulary, frequent pieces counting more.
LETTER_PAIRS = (
    "ga89geaf9hc696ham686bbegbf 6dge4fhi8ck5gg6hk7ad6hkkak 7jbh6jk69m89hh5gk9e6akmlei "
    "7gha3hdj5ijcee7hl99e9ehibj 9f97bcchdkh896fcd568gbdaej 7igg67gj5kj9hf5gj7d88kiidk "
    "8hhg4gb67lj9e88gl6ac8jkkck 5fgg3jjj6lkefc6hlaf7blilck ac798b9jhhe8947cia77hanfmd "
    "5gfe4gffbfdffd5eee9f5gggfg 8fgg3gde5ifbe89gic7acgeich 6gh94dhk6me6gg7emha9afin8n "
    "59gf4hhk7mke9e76lgbfaklkcm 8k866d5i9idegb9hlh75cdlldj dba9eccgcjc884a9o6997b9gfk "
    "6kgf5jg99mj7gh68m5a89kljdm egffegfffggafcfdeced1fggfg 7hba4gbi6ocdaa6flb88bdilaj "
    "9i9h5gh87nccde89hg748jendi 7jdh4hk65nldfg8go7999jfi9j aa9a8daiakh786han566ihkghi "
    "5jhh2jij5kjgfh8ikffggjkkfk 5ihf5ii66jheh86gj9afejdifj 8e7e7bgc7ggfcfd4gfe4degbbg "
    "acbc6gfh9hh88866hc59ghdffg 6efd2ffe7feeec7ffeeb9fbf99"
).split()
FALSE_SHARE = 0.01
REPLACEMENT = "[secret]"


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity(values: list[int], size: int) -> float:
    """Chi-squared test of equally likely symbols, by the cube-root normal approximation; one-sided."""
    mean = len(values) / size
    counts = Counter(values)
    statistic = sum((n - mean) ** 2 for n in counts.values()) / mean + (size - len(counts)) * mean
    free = size - 1
    z = ((statistic / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    return math.erfc(z / math.sqrt(2)) / 2


def runs(values: list[int], size: int) -> float:
    """Wald-Wolfowitz test on the upper and lower half of the alphabet."""
    high = [v >= size // 2 for v in values]
    n, ups = len(high), sum(high)
    downs = n - ups
    if not ups or not downs:
        return 2.0 ** (1 - n)
    mean = 1 + 2 * ups * downs / n
    variance = (mean - 1) * (mean - 2) / (n - 1)
    seen = 1 + sum(a != b for a, b in zip(high, high[1:]))
    return two_sided((seen - mean) / math.sqrt(variance)) if variance > 0 else 1.0


def serial_correlation(values: list[int]) -> float:
    """Correlation of each symbol with the next."""
    n = len(values)
    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values)
    if not spread:
        return 0.0
    r = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / spread
    return two_sided((r + 1 / n) * math.sqrt(n))


def kind_of(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def pair_costs() -> dict[tuple[str, str], float]:
    """Bits that a character costs after another in ordinary text."""
    characters = ENCODINGS[-1][1]
    among = Counter(map(kind_of, characters))
    costs = {}
    for a in characters:
        for b in characters:
            costs[a, b] = -math.log2(NEXT_KIND[kind_of(a)][kind_of(b)])
            if a.isalpha() and b.isalpha():
                costs[a, b] += int(LETTER_PAIRS[ord(a.lower()) - 97][ord(b.lower()) - 97], 36) / 2
            else:
                costs[a, b] += math.log2(among[kind_of(b)])
    return costs


PAIR_COSTS = pair_costs()


def chance_of_text(string: str, size: int) -> float:
    """Bound on the chance that ordinary text looks as random as the string, in an encoding of ``size`` symbols.

    Something that is t times likelier in random strings than in ordinary text
    comes up in ordinary text with a chance of 1 / t at most, for each encoding
    that could have been inferred.
    """
    text = math.log2(len(ENCODINGS[-1][1])) + sum(map(PAIR_COSTS.__getitem__, pairwise(string)))
    return 2.0 ** min(0.0, math.log2(len(ENCODINGS)) + len(string) * math.log2(size) - text)


def chance(string: str) -> float:
    """chance_of_text under the smallest encoding that has the characters; 1 if a test finds the string not random."""
    used = set(string)
    places = next(places for _, places in ENCODINGS if used <= places.keys())
    values, size = [places[c] for c in string], len(places)
    if min(uniformity(values, size), runs(values, size), serial_correlation(values)) < LEAST_CHANCE:
        return 1.0
    return chance_of_text(string, size)


def random_spans(text: str) -> list[tuple[int, int]]:
    """Spans of strings that look random, with false finds controlled over the text."""
    tested = [m.span() for m in CANDIDATE.finditer(text)]
    if not tested:
        return []
    total = sum(b - a for a, b in tested)
    # Longer strings say more: a string's chance is weighed by its share of the length.
    judged = sorted((chance(text[a:b]) * total / ((b - a) * len(tested)), a, b) for a, b in tested)
    found = 0
    for rank, (weighed, _, _) in enumerate(judged, 1):
        if weighed <= FALSE_SHARE * rank / len(judged):
            found = rank
    return sorted((a, b) for _, a, b in judged[:found])


def find(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all finds in KINDS' numbers, by start, then kind.

    Random strings are only reported where no pattern found anything.
    """
    finds = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        finds += [(0, *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    finds += [(1, *m.span()) for m in ACCESS.finditer(text)]
    finds += [(2, *m.span()) for m in HEX.finditer(text)]
    finds += [(3, a, b) for a, b in random_spans(text) if all(b <= c or d <= a for _, c, d in finds)]
    return sorted(finds, key=lambda x: (x[1], x[0]))


def spans(text: Column) -> Column:
    """array<struct<kind,first,last>> of a text column; positions are characters, last is exclusive.

    Null and empty texts have no finds.
    """

    @F.pandas_udf("array<struct<kind:string,first:int,last:int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": KINDS[k], "first": a, "last": b} for k, a, b in find(t)] for t in texts],
                            dtype="object")

    return found(F.coalesce(text.cast("string"), F.lit("")))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with its own columns and every find replaced by REPLACEMENT; other texts stay as they are."""

    @F.pandas_udf("string")
    def hidden(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([t if t is None else without(t, find(t)) for t in texts], dtype="object")

    return docs.withColumn(text_col, hidden(F.col(text_col).cast("string")))


def without(text: str, finds: list[tuple[int, int, int]]) -> str:
    kept, at = [], 0
    for _, first, last in finds:
        if last <= at:
            continue
        kept += [text[at : max(at, first)], REPLACEMENT if first >= at else ""]
        at = last
    return "".join([*kept, text[at:]])
