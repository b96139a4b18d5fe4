"""Write pages as web archives (WARC 1.1) that hold each large payload once.

Digests are grouped without the payloads to find those that several records
share.  Of these records, the one with the largest id is the response; the
others become revisit records that refer to it.  Archives are written and read by Spark's
own text and binary sources, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this many bytes are always stored in full.
REVISIT_BYTES = 1000
#: Bytes of payload that an archive file holds on average.
ARCHIVE_BYTES = 32 << 20
#: A digest's records are dealt to so many tasks when they meet their response.
SALTS = 16

END = "\r\n\r\n"
READ = ("record_id string, target_uri string, record_type string, refers_to string, "
        "payload_digest string, payload_bytes bigint, payload binary")


def headers(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
            payload_col: str = "html") -> DataFrame:
    """id, url, payload (binary, null: empty), its SHA-1 in hex and its length."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    return pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
        F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("n_bytes"),
    )


def resolve_revisits(records: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add refers_to: the id of the response that a record revisits, else null.

    Rows that repeat the response's own id are responses too; rows without an
    id neither revisit nor are revisited.
    """
    large = records.where((F.col("n_bytes") >= least_bytes) & F.col("id").isNotNull())
    originals = (
        large.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = records.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    revisits = (F.col("id") != F.col("original")) & (F.col("n_bytes") >= least_bytes)
    return (
        salted.join(originals, ["digest", "salt"], "left")
        .withColumn("refers_to", F.when(revisits, F.col("original")))
        .drop("salt", "original")
    )


def record_text() -> Column:
    """A record up to the blank lines that end it: fresh headers, then the block."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    # A control character or a space in an address would break the header.
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n_bytes").cast("string"), F.lit(END))
    length = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.when(F.col("id").isNull(), F.lit("")).otherwise(line("WARC-Record-ID", urn(F.col("id")))),
        F.when(F.col("url").isNull(), F.lit("")).otherwise(line("WARC-Target-URI", address)),
        line("WARC-Date", F.date_format(
            F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", urn(F.col("refers_to"))),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        )).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", length.cast("string")),
        F.lit("\r\n"), http,
        F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")),
    )


def write_archives(records: DataFrame, folder: str, records_per_file: int) -> None:
    """Write records with refers_to as compressed archive files to a new folder.

    The blank lines after a record are the text source's line separator.
    """
    (records.select(record_text().alias("value")).write
     .option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
     .text(folder))


def parse(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, in READ's order."""
    at = 0
    while at < len(archive):
        top = archive.index(b"\r\n\r\n", at)
        head = dict(x.split(": ", 1) for x in archive[at:top].decode().split("\r\n")[1:])
        end = top + 4 + int(head["Content-Length"])
        if archive[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"record at byte {at} does not end where its length says")
        body = archive.index(b"\r\n\r\n", top + 4) + 4
        stated = int(re.search(rb"Content-Length: (\d+)", archive[top + 4 : body])[1])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = None
        if head["WARC-Type"] == "response":
            payload = archive[body:end]
            if hashlib.sha1(payload).hexdigest() != digest or len(payload) != stated:
                raise ValueError(f"the payload of the record at byte {at} does not match its digest")
        name = lambda field: head[field][len("<urn:page:") : -1] if field in head else None
        yield (name("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"],
               name("WARC-Refers-To"), digest, stated, payload)
        at = end + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of a folder of archives; responses are checked against their digest."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                columns = [[] for _ in range(7)]
                for record in parse(gzip.decompress(content.as_py())):
                    for column, value in zip(columns, record):
                        column.append(value)
                kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = [x.split()[0] for x in READ.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(rows, READ)


def archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
            payload_col: str = "html", least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write pages to a new folder of deduplicated archives and read them back.

    Null payloads are empty payloads, null addresses and ids leave their
    header out.  Ties cannot occur: the largest id is the response.  Further
    columns are ignored.
    """
    records = headers(pages, id_col, url_col, payload_col)
    mean = records.agg(F.avg("n_bytes")).first()[0] or 0
    write_archives(resolve_revisits(records, least_bytes), folder, int(ARCHIVE_BYTES / (mean + 1000)) + 1)
    return read_archives(pages.sparkSession, folder)
