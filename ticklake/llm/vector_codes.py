"""Compression of vectors to one byte a part, with codebook entries ruled out by fixed pivots.

A vector is cut into equal parts, and each part is written as the number of the
nearest entry in the codebook of its position. A part's distances to a few fixed
pivots are computed once. As the codebooks move from round to round, only the
entries' own distances to the pivots change, and the largest difference of the
two is a bound that the distance of part and entry can't fall below. Entries are
tried in the order of their bounds until these exceed the best distance found.
Bounds are rounded down by more than their rounding error and distances are exact
whole numbers, so the codes are those of a full comparison.

Vectors that are null, or have null or non-finite components, are left out.
Vectors with another number of components than asked for have null as code and
error. Repeated rows count each time; rows without id start codebook entries last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.texts import read_table
from ticklake.llm.vectors import (
    ERROR,
    blocks,
    checked,
    floored_means,
    is_finite,
    matrix,
    pivot_distances,
    spread_pivots,
    squared_distances,
    sums_by_group,
    whole_numbers,
)
from ticklake.session import scratch_path

PIVOTS = 6

# Entries are tried in steps: so many of those with the lowest bounds, then up to so many, and so on.
STEPS = (0, 4, 16, 64, 256)


def nearest_entries(
    values: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, of_book: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the first of equally near ones, and its squared distance."""
    least = np.zeros((len(values), len(book)))
    for own, entries in zip(to_pivots.T, of_book.T, strict=True):
        np.maximum(least, np.abs(own[:, None] - entries) - ERROR * (own[:, None] + entries), out=least)
    least = least**2 * (1 - ERROR)
    order = np.argsort(least, axis=1)
    nearest, distances = np.full(len(values), len(book)), np.full(len(values), np.iinfo(np.int64).max)
    open_rows = np.arange(len(values))
    for start, end in zip(STEPS, STEPS[1:]):
        tried = order[open_rows, start:end]
        if not tried.size:
            break
        possible = np.take_along_axis(least[open_rows], tried, axis=1) <= distances[open_rows, None]
        open_rows, tried, possible = (x[possible[:, 0]] for x in (open_rows, tried, possible))
        rows, columns = np.nonzero(possible)
        found = np.full(tried.shape, np.iinfo(np.int64).max)
        found[rows, columns] = squared_distances(values[open_rows[rows]], book[tried[rows, columns]])
        best = np.minimum(found.min(axis=1, initial=np.iinfo(np.int64).max), distances[open_rows])
        first = np.where(found == best[:, None], tried, len(book)).min(axis=1, initial=len(book))
        tied = np.where(distances[open_rows] == best, nearest[open_rows], len(book))
        nearest[open_rows], distances[open_rows] = np.minimum(first, tied), best
    return nearest, distances


class Books:
    """The codebooks of all parts (part, entry, component) with their pivots (part, pivot, component)."""

    def __init__(self, entries: np.ndarray, pivots: list[np.ndarray]):
        self.entries, self.pivots = entries, pivots
        self.to_pivots = [pivot_distances(book, own) for book, own in zip(entries, pivots, strict=True)]

    def parts(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, len(self.entries), axis=1)

    def pivot_columns(self, values: np.ndarray) -> np.ndarray:
        """Distances of each part of each row to its own pivots, side by side."""
        return np.hstack([pivot_distances(part, own) for part, own in zip(self.parts(values), self.pivots, strict=True)])

    def nearest(self, values: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each part of each row."""
        near = np.split(to_pivots, np.cumsum([len(own) for own in self.pivots])[:-1], axis=1)
        found = [nearest_entries(*of_part) for of_part in zip(self.parts(values), near, self.entries, self.to_pivots, strict=True)]
        return np.stack([x[0] for x in found], axis=1), np.stack([x[1] for x in found], axis=1)


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, size: int = 64, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's `code` and `error`, beside `vec_id` and `label`, and the codebooks (part, entry, component).

    `vectors` has vec_id, embedding and label. `code` has two hex digits a part; `error` is the squared distance to
    what the code stands for. Components count in units of 1/`scale`, rounded down. `parts` divides `size`, and
    `entries` is 256 at most.
    """
    spark, path, width = vectors.sparkSession, scratch_path(vectors.sparkSession, "codes"), size // parts
    kept = vectors.where(is_finite(F.col("embedding")))
    kept = kept.select("vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("values"))
    fitting = kept.where(F.size("values") == size)
    starts = fitting.select("vec_id", "values").orderBy(F.asc_nulls_last("vec_id"), "values").limit(entries).collect()
    first = checked(np.array([row["values"] for row in starts], np.int64).reshape(-1, size))
    book = np.stack(np.split(first, parts, axis=1))
    pivots = [spread_pivots(own, PIVOTS) for own in book]
    books = Books(book, pivots)

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                near = books.pivot_columns(checked(matrix(block["values"])))
                yield block.append_column("to_pivots", pa.array(list(near), pa.list_(pa.float64())))

    label = vectors.schema["label"].dataType.simpleString()
    kinds = f"vec_id long, label {label}"
    fitting.mapInArrow(with_pivots, f"{kinds}, values array<long>, to_pivots array<double>").write.parquet(f"{path}/vectors")
    stored = spark.read.parquet(f"{path}/vectors")

    def sums(books: Books):
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(books.entries.shape[:2], np.int64), np.zeros_like(books.entries)
            for batch in batches:
                for block in blocks(batch):
                    values = matrix(block["values"])
                    nearest, _ = books.nearest(values, matrix(block["to_pivots"]))
                    for part, own in enumerate(books.parts(values)):
                        found = sums_by_group(nearest[:, part], own, counts.shape[1])
                        counts[part] += found[0]
                        totals[part] += found[1]
            part, entry = np.nonzero(counts)
            columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry])]
            columns.append(pa.array(list(totals[part, entry]), pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "count", "sums"])

        return of_batches

    for _ in range(rounds):
        partial = stored.select("values", "to_pivots").mapInArrow(sums(books), "part int, entry int, count long, sums array<long>")
        book = book.copy()
        for (part, entry), mean in floored_means(partial, ["part", "entry"], width).items():
            book[part, entry] = mean
        books = Books(book, pivots)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                nearest, distances = books.nearest(matrix(block["values"]), matrix(block["to_pivots"]))
                codes = pa.array([bytes(code).hex() for code in nearest.astype(np.uint8)], pa.string())
                columns = [block["vec_id"], block["label"], codes, pa.array(distances.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    unfit = kept.where(F.size("values") != size).select("vec_id", "label", F.lit(None).alias("code"), F.lit(None).alias("error"))
    return stored.mapInArrow(coded, f"{kinds}, code string, error long").unionByName(unfit), book


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding with its error, the error of all with its label, and a digest of the codebooks."""
    coded, book = compress_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    path = scratch_path(spark, "coded")
    coded.write.parquet(f"{path}/codes")
    coded = spark.read.parquet(f"{path}/codes")
    # Stored, so that Spark knows the size of the sums when it chooses how to join them.
    coded.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(f"{path}/labels")
    sums = spark.read.parquet(f"{path}/labels").withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, coded["label"].eqNullSafe(sums["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
