"""Whole-array text helpers shared by the corpus operators.

Texts are handled as their UTF-8 bytes, so one numpy pass covers a whole text.
Words are runs of bytes other than blanks, tabs and line ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, *range(9, 14)]] = True

SHINGLE = 5
NOTHING = np.zeros(0, np.uint8)

# An output batch of the token operators ends after so many bytes of text, which bounds what a worker holds at once.
BATCH_BYTES = 1 << 20

# Texts are hashed in blocks of so many bytes, which bounds the memory for a very long text.
BLOCK = 1 << 20

BASE = 0x9E3779B97F4A7C15
POSITION = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def octets(value: pa.Scalar) -> np.ndarray:
    """The UTF-8 bytes of a string value, without copying; none for null."""
    data = value.as_buffer() if value.is_valid else None
    return np.frombuffer(data, np.uint8) if data else NOTHING


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """A batch in parts of about BATCH_BYTES of text, of one row at least."""
    # What earlier work has freed in this process goes back to the machine first.
    pa.default_memory_pool().release_unused()
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(octets(text))
        if size >= BATCH_BYTES:
            yield texts[start : at + 1]
            start, size = at + 1, 0
    yield texts[start:]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            def powers(base: int) -> np.ndarray:
                factors = np.full(max(size, 1 << 16), base, np.uint64)
                factors[0] = 1
                return np.cumprod(factors, dtype=np.uint64)

            cls.up, cls.down = powers(BASE), powers(pow(BASE, -1, 1 << 64))
        return cls.up[:size], cls.down[:size]


def runs(outside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where `outside` is false."""
    edged = np.ones(len(outside) + 2, bool)
    edged[1:-1] = outside
    changes = np.flatnonzero(edged[1:] != edged[:-1])
    return changes[::2], changes[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; `starts` and `ends` ascend."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        up, down = Powers.upto(int(ends[upto - 1] - low) + 1)
        sums = np.zeros(len(up), np.uint64)
        np.cumsum((data[low : ends[upto - 1]].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        first = starts[at:upto] - low
        out[at:upto] = (sums[ends[at:upto] - low] - sums[first]) * down[first]
        at = upto
    return mixed(out)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in text order."""
    return span_hashes(data, *runs(SEPARATOR[data]))


def shingles(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each window of five words; a shorter text is one window."""
    if 0 < len(words) < SHINGLE:
        words = np.concatenate([words, np.zeros(SHINGLE - len(words), np.uint64)])
    count = max(0, len(words) - SHINGLE + 1)
    total = np.zeros(count, np.uint64)
    for at in range(SHINGLE):
        total += words[at : at + count] * POSITION[at]
    return mixed(total)


def occurrences(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.ones(len(values), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    places = np.arange(len(values))
    out = np.empty(len(values), np.int64)
    out[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return out
