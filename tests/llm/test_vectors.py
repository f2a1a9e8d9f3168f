"""Clusters and codes of vectors against full comparisons in plain Python. All vectors are made up."""

import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ticklake.llm import vector_clusters, vector_codes
from ticklake.llm.vectors import checked, pivot_distances, spread_pivots

KIND = "vec_id long, embedding array<float>, label int, cluster string"


def made_up(count, seed):
    """Rows with many equal vectors and ties, and with nulls, infinities and another length."""
    rng = random.Random(seed)
    rows = [(i, [float(rng.randint(-2, 2)) / 64 * (1 + 7 * (i % 3)) for _ in range(64)], rng.choice([None, 1, 2]), "own") for i in range(count)]
    rows += [(count + i, rows[0][1], 1, None) for i in range(30 if rows else 0)]
    odd = [None, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] * 64]
    return rows + [(1000 + i, vector, None, None) for i, vector in enumerate(odd)]


def write(spark, folder, rows):
    spark.createDataFrame(rows, KIND).repartition(3).write.parquet(f"{folder}/embeddings.parquet")


def units(rows, scale):
    kept = [row for row in rows if row[1] and all(x is not None and math.isfinite(x) for x in row[1])]
    return kept, [[math.floor(scale * float(np.float32(x))) for x in row[1]] for row in kept]


def nearest(vector, centers):
    """Squared distance and number of the nearest centre."""
    return min((sum((x - y) ** 2 for x, y in zip(vector, center)), at) for at, center in enumerate(centers))


def moved(vectors, centers, found):
    out = []
    for at, center in enumerate(centers):
        own = [vector for vector, (_, number) in zip(vectors, found) if number == at]
        out.append([sum(column) // len(own) for column in zip(*own)] if own else center)
    return out


@pytest.mark.parametrize("count", [5, 120])
def test_clusters(spark, tmp_path, count):
    rows = made_up(count, count)
    write(spark, tmp_path, [*rows, (2000, [0.5] * 63, None, None)])
    kept, vectors = units(rows, 64)
    draw = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest())
    centers = [vectors[i] for i in draw[:16]]
    for _ in range(3):
        centers = moved(vectors, centers, [nearest(vector, centers) for vector in vectors])
    found = [nearest(vector, centers) for vector in vectors]
    total, expected = sum(distance for distance, _ in found), []
    for row, (distance, at) in zip(kept, found):
        own = sum(x for x, number in found if number == at)
        expected.append((row[0], at, distance, own, total, hashlib.sha256(",".join(map(str, centers[at])).encode()).hexdigest()))
    assert sorted(map(tuple, vector_clusters.document_clusters(spark, str(tmp_path)).collect())) == sorted(expected)


@pytest.mark.parametrize("count", [5, 300])
def test_codes(spark, tmp_path, count):
    rows = made_up(count, count)
    write(spark, tmp_path, [*rows, (2000, [0.5] * 63, 7, None)])
    kept, vectors = units(rows, 1024)
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:256]
    numbers, errors, books = [""] * len(kept), [0] * len(kept), []
    for part in range(4):
        own = [vector[16 * part : 16 * part + 16] for vector in vectors]
        book = [own[i] for i in first]
        for _ in range(4):
            book = moved(own, book, [nearest(x, book) for x in own])
        for i, (distance, at) in enumerate(nearest(x, book) for x in own):
            numbers[i] += f"{at:02x}"
            errors[i] += distance
        books += [x for entry in book for x in entry]
    by_label = {label: sum(e for e, row in zip(errors, kept) if row[2] == label) for label in (None, 1, 2)}
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    expected = {row[0]: (code, error, by_label[row[2]], digest) for row, code, error in zip(kept, numbers, errors)}
    expected[2000] = (None, None, None, digest)
    found = vector_codes.document_codes(spark, str(tmp_path)).collect()
    assert len(found) == len(expected) and {row.vec_id: tuple(row)[1:] for row in found} == expected


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 30), st.integers(1, 10**6), st.integers(0, 2**32))
def test_bounds_never_rule_out_the_nearest(count, reach, seed):
    rng = np.random.default_rng(seed)
    values, centers = rng.integers(-reach, reach + 1, (40, 8)), rng.integers(-reach, reach + 1, (count, 8))
    values[:5] = centers[0]
    pivots = spread_pivots(centers, 4)
    near, of_centers = pivot_distances(values, pivots), pivot_distances(centers, pivots)
    expected = [nearest(vector, centers.tolist()) for vector in values.tolist()]
    for found in (
        vector_clusters.nearest_centroids(values, near, centers, pivots),
        vector_codes.nearest_entries(values, near, centers, of_centers),
    ):
        assert list(zip(found[1].tolist(), found[0].tolist())) == expected


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, made_up(0, 0))
    assert vector_clusters.document_clusters(spark, str(tmp_path)).collect() == []
    assert vector_codes.document_codes(spark, str(tmp_path)).collect() == []


def test_distances_beyond_64_bits_are_refused():
    with pytest.raises(ValueError):
        checked(np.full((1, 64), 2**40))
