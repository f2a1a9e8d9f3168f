"""Whole-number vectors for exact distances, shared by the operators on embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that are worked on at once, which bounds the tables of bounds and differences.
BLOCK_ROWS = 512

# Relative error that sums, products and roots of a few doubles stay below.
ERROR = 2.0**-48


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has no null, infinite or undefined component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, BLOCK_ROWS):
        yield batch.slice(start, BLOCK_ROWS)


def matrix(lists: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix, one row each."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def checked(values: np.ndarray) -> np.ndarray:
    """The values, if squared distances between such rows fit 64 bits; components of ordinary embeddings always do."""
    if values.size and values.shape[1] * (2.0 * np.abs(values.astype(float)).max()) ** 2 >= 2.0**63:
        raise ValueError("components are too large for whole-number distances")
    return values


def squared_distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows to the rows beside them."""
    return ((some - others) ** 2).sum(axis=-1)


def spread_pivots(candidates: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` different rows, each as far as possible from those before it."""
    if not len(candidates):
        return candidates
    chosen, gaps = [0], squared_distances(candidates, candidates[0])
    while len(chosen) < most and gaps.max() > 0:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, squared_distances(candidates, candidates[chosen[-1]]))
    return candidates[chosen]


def pivot_distances(values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of each row to each pivot."""
    return np.sqrt(squared_distances(values[:, None, :], pivots[None, :, :]).astype(float))


def sums_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of rows and exact sums of `values` for each of `size` groups."""
    counts, sums = np.bincount(groups, minlength=size), np.zeros((size, values.shape[1]), np.int64)
    np.add.at(sums, groups, values)
    return counts, sums


def floored_means(partial: DataFrame, keys: list[str], width: int) -> dict[tuple, list[int]]:
    """The componentwise mean of each group, rounded down, from `partial` counts and sums of its rows.

    There is one row a group, so `keys` must be bounded, like the centroids of a clustering.
    """
    sums = [F.sum(F.col("sums")[at]).alias(f"sum_{at}") for at in range(width)]
    rows = partial.groupBy(*keys).agg(F.sum("count").alias("count"), *sums).collect()
    return {tuple(row[: len(keys)]): [total // row["count"] for total in row[len(keys) + 1 :]] for row in rows}
