"""Document fingerprints that add up: a multiset hash of a text's paragraphs.

Each paragraph is hashed to a vector: two wide sums that tell texts apart, and
a histogram of its five-word passages with random signs. A document's
fingerprint is the sum of its paragraphs' vectors modulo powers of two. So the
order of paragraphs doesn't matter, a paragraph is inserted or deleted by one
addition or subtraction, and equal texts have equal fingerprints. The signed
histograms of two documents also tell how much of their passages they share.

Null and empty texts have no paragraphs; their fingerprint is zero, and two
such documents are alike.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticklake.llm.texts import POSITION, mixed, occurrences, read_table, shingles, word_hashes

# Two 64-bit sums, then the histogram's 32-bit sums.
WIDE, LANES = 2, 128
SIZE = 8 * WIDE + 4 * LANES

SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of a text's paragraphs (its lines)."""
    return add(*map(paragraph, text.split("\n"))) if text else bytes(SIZE)


@lru_cache(maxsize=1024)
def paragraph(text: str) -> bytes:
    """The vector of one paragraph; an edited text shares most of them with the texts it is made of."""
    data = text.encode()
    wide = np.frombuffer(hashlib.blake2b(data, digest_size=8 * WIDE).digest(), "<u8")
    passages = shingles(word_hashes(np.frombuffer(data, np.uint8)))
    # Repeats within the paragraph count as passages of their own.
    passages = mixed(passages + occurrences(passages).astype(np.uint64) * POSITION[0])
    signs = (passages >> np.uint64(63)).astype(np.float64) * 2 - 1
    sums = np.bincount((passages % np.uint64(LANES)).astype(np.int64), signs, LANES)
    return wide.tobytes() + sums.astype(np.int64).astype("<i4").tobytes()


def add(*prints: bytes) -> bytes:
    """The fingerprint of all paragraphs of several fingerprints together."""
    joined = b"".join(prints)
    rows = np.frombuffer(joined, np.uint8).reshape(-1, SIZE)
    wide = np.ascontiguousarray(rows[:, : 8 * WIDE]).view("<u8").sum(axis=0, dtype="<u8")
    lanes = np.ascontiguousarray(rows[:, 8 * WIDE :]).view("<i4").sum(axis=0, dtype="<i4")
    return wide.tobytes() + lanes.tobytes()


def remove(whole: bytes, part: bytes) -> bytes:
    """The fingerprint that is left when a part's paragraphs are taken out."""
    wide = np.frombuffer(whole, "<u8", WIDE) - np.frombuffer(part, "<u8", WIDE)
    lanes = np.frombuffer(whole, "<i4", offset=8 * WIDE) - np.frombuffer(part, "<i4", offset=8 * WIDE)
    return wide.tobytes() + lanes.tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of passages that two documents have in common, 0 to 1; equal ones have 1."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(x, "<i4", offset=8 * WIDE).astype(float) for x in (one, other))
    total = a @ a + b @ b
    return float(np.clip(2 * (a @ b) / total, 0, 1)) if total else 0.0


def with_next(documents: DataFrame, buckets: int | None = None) -> DataFrame:
    """Documents in buckets of descending `doc_id`, each bucket followed by the first document of the next.

    `guest` marks that extra document; after the last bucket comes the first document of all. Null ids come
    last. Quantiles of the ids bound the buckets, so each text is moved once and none is moved to a single task.
    """
    buckets = buckets or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / buckets for i in range(1, buckets)] or [0.5]
    first, bounds = documents.agg(F.max("doc_id"), F.percentile_approx("doc_id", quantiles, 10 * buckets)).first()
    starts = sorted(set(bounds or ()) - {first}, reverse=True) if buckets > 1 else []
    if starts:
        before = F.size(F.filter(F.lit(starts), lambda start: start >= F.col("doc_id")))
        bucket = F.when(F.col("doc_id").isNull(), len(starts)).otherwise(before)
    else:
        bucket = F.lit(0)
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("guest"), F.lit(0).alias("after"))
    ahead = F.struct((bucket - 1).alias("bucket"), F.lit(True).alias("guest"), F.lit(0).alias("after"))
    around = F.struct(F.lit(len(starts)).alias("bucket"), F.lit(True).alias("guest"), F.lit(1).alias("after"))
    places = F.when(F.col("doc_id").eqNullSafe(F.lit(first)), F.array(own, around))
    if starts:
        places = places.when(F.col("doc_id").isin(starts), F.array(own, ahead))
    return (
        documents.select("doc_id", "text", F.inline(places.otherwise(F.array(own))))
        .repartitionByRange(len(starts) + 1, "bucket")
        .sortWithinPartitions("bucket", "after", F.desc_nulls_last("doc_id"), "text", "guest")
    )


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document with the next one of its bucket, and with itself once edited."""
    held = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            text = row["text"] or ""
            now = (row["bucket"], row["doc_id"], text, None if row["guest"] and held is None else fingerprint(text))
            if held and held[0] == now[0]:
                changed = edited(held[2], text)
                its = fingerprint(changed)
                out.append({
                    "doc_id": held[1],
                    "n_chars": len(held[2]),
                    "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
                    "fingerprint": base64.b64encode(held[3]).decode(),
                    "edited_fingerprint": base64.b64encode(its).decode(),
                    "near_edited": likeness(held[3], its),
                    "near_next": likeness(held[3], now[3]),
                })
            held = None if row["guest"] else now
        yield pa.RecordBatch.from_pylist(out, SCHEMA)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and its likeness to that and to the next document."""
    return with_next(read_table(spark, folder, "documents")).mapInArrow(compare_neighbours, from_arrow_schema(SCHEMA))
