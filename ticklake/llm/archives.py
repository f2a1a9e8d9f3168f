"""Web archives (WARC 1.1): writing pages, and replacing repeated payloads by revisit records.

Archives are gzip files of whole records, at most 2 GB each, which any WARC
reader opens. Every record carries an HTTP header with the payload's length; a
revisit record carries that header alone and names the record it repeats.

A null payload counts as empty, and empty payloads repeat each other like any
others. Pages without an id or address are written with these left empty.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticklake.llm.texts import read_table
from ticklake.session import scratch_path

END = "\r\n\r\n"
HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

HEADERS = pa.schema([
    ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
])
RECORDS = HEADERS.append(pa.field("payload", pa.string()))

# Record ids hold the page's id and a number that tells repeated pages apart.
PAGE_OF = re.compile(r"<urn:page:(-?\d*):\d+>")
FLUSH_BYTES, FLUSH_ROWS = 8 << 20, 2000


def sha1_base32(value: Column) -> Column:
    """The SHA-1 digest of a value in base 32, as WARC headers give it."""
    digest = F.sha1(value)
    pieces = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*pieces), HEX, BASE32)


def write_archives(records: DataFrame, folder: str) -> None:
    """Writes records (the columns of RECORDS); each task writes one archive."""
    revisit, text = F.col("record_type") == "revisit", lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes", F.lit(END))
    block = F.when(revisit, F.col("_http")).otherwise(F.concat("_http", text("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), "record_type",
        F.lit("\r\nWARC-Record-ID: "), "record_id",
        F.lit(f"\r\nWARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: "), F.regexp_replace(text("url"), r"\s", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "payload_digest",
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), "refers_to_record"
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("_block"), F.lit(END),
    )
    written = records.withColumn("_http", http).withColumn("_block", block).select(F.concat(header, "_block").alias("value"))
    written.write.option("lineSep", END).option("compression", "gzip").text(folder)


def parse_records(content: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive in order."""
    while first := content.readline():
        if not first.strip():
            continue
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(content.readline, b"\r\n"))
        block = content.read(int(fields["Content-Length"]))
        http, _, payload = block.partition(END.encode())
        page, original = (PAGE_OF.fullmatch(fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
        yield {
            "record_id": fields["WARC-Record-ID"],
            "page_id": int(page[1]) if page and page[1] else None,
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "refers_to": int(original[1]) if original and original[1] else None,
            "payload": payload.decode(),
        }


def archive_reader(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of archive files into batches of records."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("content"):
                held, size = [], 0
                for record in parse_records(gzip.open(pa.BufferReader(file.as_buffer()))):
                    held.append({name: record[name] for name in schema.names})
                    size += record["payload_bytes"]
                    if size > FLUSH_BYTES or len(held) >= FLUSH_ROWS:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return read


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of a folder's archives, with or without payloads."""
    schema = RECORDS if payloads else HEADERS
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(archive_reader(schema), from_arrow_schema(schema))


def crawl_records(pages: DataFrame) -> DataFrame:
    """A response record for each page (page_id, url, html)."""
    payload = F.coalesce("html", F.lit(""))
    number = F.monotonically_increasing_id().cast("string")
    return pages.select(
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), number, F.lit(">")).alias("record_id"),
        "page_id", "url", F.lit("response").alias("record_type"), sha1_base32(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.lit(None).cast("string").alias("refers_to_record"), payload.alias("payload"),
    )


def resolve_revisits(spark: SparkSession, source: str, target: str, least_bytes: int = 0) -> None:
    """Writes the archives of `source` anew to `target`, each payload of `least_bytes` or more only once.

    The record with the largest page id keeps the payload, the others revisit it. Only headers are
    compared; payloads move once, to their records' decisions.
    """
    headers = read_archives(spark, source, payloads=False).where(F.col("payload_bytes") >= least_bytes)
    original = F.max(F.struct("page_id", "record_id"))["record_id"]
    repeated = headers.groupBy("payload_digest").agg(original.alias("refers_to_record"), F.count("*").alias("copies")).where("copies > 1")
    revisits = (
        headers.select("record_id", "payload_digest").join(repeated, "payload_digest")
        .where("record_id <> refers_to_record").select("record_id", "refers_to_record")
    )
    resolved = read_archives(spark, source).join(revisits, "record_id", "left")
    kind = F.when(F.col("refers_to_record").isNull(), "response").otherwise("revisit")
    write_archives(resolved.withColumn("record_type", kind), target)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, resolves repeated payloads, and lists the records of the new archives."""
    crawled, resolved = scratch_path(spark, "crawl"), scratch_path(spark, "resolved")
    write_archives(crawl_records(read_table(spark, folder, "pages")), crawled)
    resolve_revisits(spark, crawled, resolved)
    return read_archives(spark, resolved, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
