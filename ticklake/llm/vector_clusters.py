"""Clusters of vectors around centroids, with distances ruled out by Ptolemy's inequality.

For two pivots p and q, the distance of a vector x and a centroid c is at least
|d(x,p) d(c,q) - d(x,q) d(c,p)| / d(p,q). The pivots never change, so a vector's
distances to them are computed once and stored with it; each round then needs
only those of the few centroids. A bound is rounded down by more than its
rounding error, and every centroid that it doesn't rule out is checked exactly in
whole numbers. So the clusters are those of a full comparison.

Vectors with another number of components than asked for, or with null or
non-finite ones, are left out. Repeated rows count each time. A row without id
can start a centroid only if there are too few others. With fewer vectors than
clusters each vector starts one; without vectors there are no clusters.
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

PIVOTS = 5


def least_distances(to_pivots: np.ndarray, of_centroids: np.ndarray, between: np.ndarray) -> np.ndarray:
    """For each row and centroid, a squared distance that the true one can't fall below."""
    least = np.zeros((len(to_pivots), len(of_centroids)))
    for p, q in zip(*np.triu_indices(len(between), 1), strict=True):
        one, other = np.outer(to_pivots[:, p], of_centroids[:, q]), np.outer(to_pivots[:, q], of_centroids[:, p])
        np.maximum(least, (np.abs(one - other) - ERROR * (one + other)) / between[p, q], out=least)
    return least**2 * (1 - ERROR)


def nearest_centroids(
    values: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first of equally near ones, and its squared distance."""
    least = least_distances(to_pivots, pivot_distances(centroids, pivots), pivot_distances(pivots, pivots))
    guess = squared_distances(values, centroids[least.argmin(axis=1)])
    rows, left = np.nonzero(least <= guess[:, None])
    found = squared_distances(values[rows], centroids[left])
    distances = np.minimum.reduceat(found, np.searchsorted(rows, np.arange(len(values))))
    nearest = found == distances[rows]
    return left[nearest][np.unique(rows[nearest], return_index=True)[1]], distances


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64
) -> tuple[DataFrame, list[list[int]]]:
    """Each vector's `cluster` and squared `distance`, beside `vec_id`, and the centroids.

    `vectors` has vec_id and embedding. Components count in units of 1/`scale`, rounded down.
    """
    path = scratch_path(vectors.sparkSession, "clusters")
    kept = vectors.where(is_finite(F.col("embedding")) & (F.size("embedding") == size))
    kept = kept.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("values"))
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = kept.orderBy(draw.asc_nulls_last(), "values").limit(clusters).collect()
    centroids = checked(np.array([row["values"] for row in starts], np.int64).reshape(-1, size))
    pivots = spread_pivots(centroids, PIVOTS)

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                near = pivot_distances(checked(matrix(block["values"])), pivots)
                yield block.append_column("to_pivots", pa.array(list(near), pa.list_(pa.float64())))

    kept.mapInArrow(with_pivots, "vec_id long, values array<long>, to_pivots array<double>").write.parquet(f"{path}/vectors")
    stored = vectors.sparkSession.read.parquet(f"{path}/vectors")

    def sums(centroids: np.ndarray):
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
            for batch in batches:
                for block in blocks(batch):
                    values = matrix(block["values"])
                    nearest, _ = nearest_centroids(values, matrix(block["to_pivots"]), centroids, pivots)
                    found = sums_by_group(nearest, values, len(centroids))
                    counts, totals = counts + found[0], totals + found[1]
            used = np.flatnonzero(counts)
            columns = [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "count", "sums"])

        return of_batches

    for _ in range(rounds):
        partial = stored.select("values", "to_pivots").mapInArrow(sums(centroids), "cluster int, count long, sums array<long>")
        means = floored_means(partial, ["cluster"], size)
        centroids = np.array([means.get((at,), old) for at, old in enumerate(centroids)], np.int64).reshape(-1, size)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                nearest, distances = nearest_centroids(matrix(block["values"]), matrix(block["to_pivots"]), centroids, pivots)
                columns = [block["vec_id"], pa.array(nearest, pa.int32()), pa.array(distances)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centroids.tolist()


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with each cluster's inertia and a digest of its centroid."""
    clustered, centroids = cluster_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    path = scratch_path(spark, "clustered")
    clustered.write.parquet(path)
    clustered = spark.read.parquet(path)
    # One row a cluster.
    inertia = {row.cluster: row.inertia for row in clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    facts = spark.createDataFrame(
        [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return clustered.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
