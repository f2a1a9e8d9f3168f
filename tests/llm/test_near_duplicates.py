import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ticklake.llm import near_duplicates as near


def direct_share(a, b):
    """Share of words in passages of the longest common subsequence, by the plain table."""
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    i, j, covered = len(a), len(b), (set(), set())
    while i and j:
        if a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            covered[0].update(range(i, i + 5))
            covered[1].update(range(j, j + 5))
        elif table[i - 1, j] >= table[i, j - 1]:
            i -= 1
        else:
            j -= 1
    return min(map(len, covered)) / (max(len(a), len(b)) + 4)


def words(rng, count):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(count)]


def changed(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        out[rng.randrange(len(out))] = "".join(rng.choices("xyz", k=6))
    return out


def test_alignment_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(60):
        one = words(rng, rng.randrange(1, 60)) * rng.randrange(1, 3)
        other = changed(rng, one, rng.randrange(3))
        if rng.random() < 0.3:
            other = other[len(other) // 2 :] + other[: len(other) // 2]
        a, b = (near.passages(np.frombuffer(" ".join(x).encode(), np.uint8)) for x in (one, other))
        share, found = direct_share(a, b), near.aligned_share(a, b)
        assert found == pytest.approx(share) if share >= 0.8 else found < 0.8


def test_nearly_all_copies_meet(data_dir):
    """Over all pairs of the documents: similar ones share a sketch, and those with 30% of their passages in common are similar."""
    texts = pq.read_table(f"{data_dir}/sf0.01/documents.parquet")["text"].to_pylist()
    found = [near.passages(np.frombuffer(text.encode(), np.uint8)) for text in sorted({text for text in texts if text})]
    sketched = [set(near.sketches(x)) for x in found]
    holders, common = {}, Counter()
    for i, x in enumerate(found):
        for passage in x.tolist():
            common.update((j, i) for j in holders.setdefault(passage, []))
            holders[passage].append(i)
    similar = {(i, j) for i, j in common if near.aligned_share(found[i], found[j]) >= 0.8}
    close = {(i, j) for (i, j), both in common.items() if both >= 0.3 * (len(found[i]) + len(found[j]) - both)}
    assert len(similar) > 50 and sum(bool(sketched[i] & sketched[j]) for i, j in similar) >= 0.95 * len(similar)
    assert len(close & similar) >= 0.9 * len(close)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, label string, bucket int")


def test_classes_of_copies(spark, tmp_path):
    rng = random.Random(4)
    rows, expected = [], {}

    def put(text, owner):
        rows.append((len(rows), text, "x", 1))
        expected[len(rows) - 1] = owner

    for group in range(12):
        text, first = words(rng, 300), len(rows)
        for copy in range(group + 1):
            put(" ".join(changed(rng, text, min(copy, 2))), first)
    for text in (None, "", " "):
        put(text, {None: len(rows), "": len(rows) - 1}.get(text, len(rows)))
    passage = words(rng, 60)
    for _ in range(20):
        put(" ".join(passage + words(rng, 100)), len(rows))
    put("one two", len(rows))
    put("one two", len(rows) - 1)
    long = words(rng, 20_000)
    put(" ".join(long), len(rows))
    put(" ".join(long[5:]), len(rows) - 1)
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.doc_id: row.class_id for row in near.document_classes(spark, str(tmp_path)).collect()} == expected
    kept = near.keep_one(table(spark, [*rows, rows[0], (None, "id is missing here", None, None)]))
    assert kept.columns == ["doc_id", "text", "label", "bucket"]
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted(set(expected.values()))
    assert kept.count() == len(set(expected.values())) + 1


def test_similar_texts_of_a_bucket_are_one_class(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_TEXTS", 40)
    rng = random.Random(8)
    # Each text is an earlier one with a few words changed, so that most are unlike any one hub.
    texts = [words(rng, 120)]
    while len(texts) < 300:
        texts.append(changed(rng, rng.choice(texts[-40:]), rng.randrange(1, 5)))
    texts = [" ".join(text) for text in texts]
    found = [near.passages(np.frombuffer(text.encode(), np.uint8)) for text in texts]
    buckets = [set(near.sketches(x)) for x in found]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if expected[i] != expected[j] and buckets[i] & buckets[j] and near.aligned_share(found[i], found[j]) >= 0.8:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    rows = near.classes(table(spark, [(i, text, "x", 1) for i, text in enumerate(texts)])).collect()
    smallest = {}
    for row in rows:
        smallest[row.label] = min(row.first_id, smallest.get(row.label, row.first_id))
    assert {row.first_id: smallest[row.label] for row in rows} == dict(enumerate(expected))


def test_bound_of_covered_words():
    """No two texts' common passages cover more words than the bound, whatever their order."""
    rng = random.Random(5)
    base = words(rng, 80)
    texts = [changed(rng, base, edits) for edits in range(12)] + [base[40:] + base[:40], base * 2, base[:3], [], words(rng, 30)]
    found = [near.passages(np.frombuffer(" ".join(text).encode(), np.uint8)) for text in texts]
    bound = near.most_covered(found)
    for i, one in enumerate(found):
        for j, other in enumerate(found):
            if i != j:
                covered = near.covered_words(np.flatnonzero(np.isin(one, other)))
                assert covered <= bound[i, j] <= near.SHINGLE * len(np.intersect1d(one, other))


def test_open_blocks_hold_each_pair_of_classes(spark, monkeypatch):
    """Every two texts of different classes meet, the bucket's hub aside, and texts of its largest class don't."""
    monkeypatch.setattr(near, "BLOCK_TEXTS", 5)
    labels = ["a"] * 31 + ["b"] * 7 + ["c", "d"]
    rows = [(1, f"{i:02}", label, 100 if i == 30 else i, 10) for i, label in enumerate(labels)]
    rows += [(2, f"{i:02}", "a", i, 10) for i in range(20)]
    members = spark.createDataFrame(rows, "bucket long, text_id string, label string, reach long, n_passages long")
    groups = {}
    for row in near.open_blocks(members).collect():
        assert row.bucket == 1
        groups.setdefault((row.one, row.other), []).append((row.text_id, row.label, row.block))
    met = Counter()
    for (one, other), held in groups.items():
        met.update((x[0], y[0]) for x in held for y in held if x < y and x[1] != y[1] and (one == other or x[2] != y[2]))
    expected = {(f"{i:02}", f"{j:02}") for j in range(40) for i in range(j) if labels[i] != labels[j] and 30 not in (i, j)}
    assert set(met) == expected and set(met.values()) == {1}
    assert max(map(len, groups.values())) < 31


def test_pairs_are_compared_in_their_first_bucket():
    sketched = np.array([[1, 5, 9], [1, 6, 9], [2, 5, 9]])
    assert near.met_before(sketched, 9).tolist() == [[True, True, True], [True, True, False], [True, False, True]]
    assert not near.met_before(sketched, 1).any()


def test_chain_of_labels(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(60)] + [("a", "b")], "text_id string, hub string")
    labels = {row.text_id: row.label for row in near.connect(links).collect()}
    assert labels == {**{f"{i:03}": "000" for i in range(61)}, "a": "a", "b": "a"}


def test_empty_table(spark):
    assert near.keep_one(table(spark, [])).collect() == []


def test_a_text_meets_its_greatest_hub_first(spark):
    rows = [(bucket, f"t{i}", f"t{i}", 100 + i, 50) for i in range(40) for bucket in range(i % 7, 24)]
    members = spark.createDataFrame(rows, "bucket long, text_id string, label string, reach long, n_passages long")
    met = near.greatest_hubs(near.hub_pairs(members)).collect()
    assert sorted(map(tuple, met)) == sorted((f"t{i}", "t39") for i in range(39))
