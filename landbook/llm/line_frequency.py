"""Quality rules for web text: lines that many documents of a host share, and repetition within a text.

A line is hashed in small letters, with single blanks and all numbers alike,
together with its host.  Lines that stand in more than ``most_documents``
different texts of a host are its furniture (menus, notices, licence lines);
they are removed, and a document that loses too many of its words is rejected.
Exact copies of a text count as one, so that copies don't condemn each other.

Everything is expressed in SQL functions.  Texts are read once; after that only
hashes of lines are shuffled.  They are combined before each shuffle, so a line
of every document reaches its task as one row per sender.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.llm.store import stored
from landbook.llm.words import let, words

#: Different texts of a host that may share a line.
MOST_DOCUMENTS = 10
#: Percentage of its words that a document must keep.
LEAST_LEFT = 50
#: Fewest words of a document, and the most of them, in percent, that may stand in repeated windows.
FEWEST_WORDS, MOST_REPEATED = 50, 50


def keys(id_col: str, text_col: str, host_col: str) -> list[Column]:
    """row_key, of the id and the host, and text_key; rows equal in both are copies."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return [F.xxhash64(id_col, host_col).alias("row_key"), F.xxhash64(text).alias("text_key")]


def covered(places: Column, length: int) -> Column:
    """Number of words in windows of ``length`` words that start at the given places, in order."""
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(places, nothing, lambda done, at: F.struct(
        (done["n"] + at + length - F.greatest(at, done["end"])).alias("n"), (at + length).alias("end")),
        lambda done: done["n"])


def repeated_places(ordered: Column) -> Column:
    """Places whose hash occurs more than once, from (hash, place) in order of the hash."""
    same = lambda hash, at: F.coalesce(F.get(ordered, at)["hash"] == hash, F.lit(False))
    return F.transform(F.filter(ordered, lambda w, i: same(w["hash"], i - 1) | same(w["hash"], i + 1)),
                       lambda w: w["place"])


def described(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts of every text, and hash and number of words of each of its lines that has any.

    Store the result before filtering it or dropping columns.  Each step names
    an array that the next reads several times, which keeps the optimizer from
    working it out anew for every element, and passes on no array longer than
    it is needed.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    normal = lambda found: F.regexp_replace(F.lower(F.array_join(found, " ")), "[0-9]+", "0")
    window = lambda hash, i: F.xxhash64(hash, F.get("hashes", i + 1), F.get("hashes", i + 2))
    several = F.size(F.array_distinct("hashes")) < F.size("hashes")
    described = docs.select(
        F.col(id_col).alias("id"), *keys(id_col, text_col, host_col),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), F.split(text, "\n").alias("lines"))
    described = described.select(
        "*", F.filter("lines", lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("worded"),
        F.transform("lines", words).alias("line_words")).drop("lines")
    described = described.select(
        "*", (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.transform("line_words", lambda found: F.struct(
            F.when(F.size(found) > 0, F.xxhash64("host", normal(found))).alias("line"),
            F.size(found).alias("n_words"))).alias("lines"),
        F.flatten("line_words").alias("words")).drop("worded", "line_words", "host")
    described = described.select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")).drop("words")
    for step in (F.transform(F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))), window),
                 F.when(several, F.sort_array(F.transform(
                     "hashes", lambda hash, i: F.struct(hash.alias("hash"), i.alias("place")))))):
        described = described.withColumn("hashes", step)
    return described.withColumn("n_repeat_words", F.coalesce(
        covered(F.sort_array(repeated_places(F.col("hashes"))), 3), F.lit(0))).drop("hashes")


def shared_lines(texts: DataFrame, most_documents: int) -> DataFrame:
    """Places of host-wide lines in every text that has any, and the words in them.

    One row for each row_key and text_key; rows that repeat both are one.
    """
    seen = texts.select("row_key", "text_key", F.posexplode("lines").alias("place", "of")).select(
        "row_key", "text_key", "place", "of.*").where("line is not null")
    frequent = seen.groupBy("line").agg(F.count_distinct("text_key").alias("n")).where(F.col("n") > most_documents)
    found = seen.join(frequent.select("line"), "line", "left_semi").groupBy("row_key", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("place", "n_words"))).alias("found"))
    return found.select("row_key", "text_key", F.col("found.place").alias("places"), F.aggregate(
        "found.n_words", F.lit(0).cast("long"), lambda n, more: n + more).alias("n_shared_words"))


def judged(texts: DataFrame, most_documents: int, least_left: int) -> DataFrame:
    """The described texts with shared places, n_shared_words, base_failed and kept."""
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = 100 * (F.col("n_words") - F.col("n_shared_words")) >= least_left * F.col("n_words")
    return texts.drop("lines").join(shared_lines(texts, most_documents), ["row_key", "text_key"], "left").withColumn(
        "n_shared_words", F.coalesce("n_shared_words", F.lit(0).cast("long"))).withColumn(
        "base_failed", failed).withColumn("kept", ~failed & left)


def line_rules(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, least_left: int = LEAST_LEFT,
               id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts and verdict for every row of docs.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short or too repetitive), kept, and
    n_shared_words, the words in lines that the host repeats.  Null texts are
    empty and, like all texts of fewer than 50 words, fail.  Documents without
    a host count as documents of one host.  Repeated rows get equal results,
    and ids may be null or repeat.  Other columns are ignored.
    """
    texts = stored(described(docs, id_col, text_col, host_col), "line-hashes")
    return judged(texts, most_documents, least_left).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_shared_words")


def without_shared_lines(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, least_left: int = LEAST_LEFT,
                         id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of docs that ``line_rules`` keeps, without the lines that their host repeats.

    All columns stay; only the text changes.
    """
    texts = stored(described(docs, id_col, text_col, host_col), "line-hashes")
    verdicts = judged(texts, most_documents, least_left).where("kept").select(
        F.struct("row_key", "text_key").alias("__key"), F.col("places").alias("__places")).dropDuplicates(["__key"])

    def rest(found: Column) -> Column:
        """The text from the lines that lie between removed ones."""
        lines, cuts = found["lines"], found["cuts"]
        between = lambda end, i: F.slice(lines, F.get(cuts, i) + 2, end - F.get(cuts, i) - 1)
        return F.array_join(F.flatten(F.transform(F.slice(cuts, F.lit(2), F.size(cuts) - 1), between)), "\n")

    cut = let(F.split(text_col, "\n"), lambda lines: let(F.struct(lines.alias("lines"), F.concat(
        F.array(F.lit(-1)), F.col("__places"), F.array(F.size(lines))).alias("cuts")), rest))
    marked = docs.withColumn("__key", F.struct(*keys(id_col, text_col, host_col)))
    return marked.join(verdicts, "__key").withColumn(
        text_col, F.when(F.col("__places").isNull(), F.col(text_col)).otherwise(cut)).select(docs.columns)
