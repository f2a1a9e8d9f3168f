import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ticklake.llm import quality_rules as rules


def direct(text):
    """The counts by a plain reading of each rule."""
    words = "".join(" " if x in "\t\n\v\f\r" else x for x in text).split(" ")
    words = [word for word in words if word]
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)), len(inside), len(lines)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é#", " ", " ", " ", "\n", "\t", "\x1c", " ", "<"]), max_size=80).map("".join))
def test_counts_equal_a_plain_reading(text):
    assert rules.text_statistics(np.frombuffer(text.encode(), np.uint8)) == direct(text)


def write(spark, folder, texts, labels):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_junk_is_told_from_prose(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("aeionrst", k=rng.randrange(2, 9))) for _ in range(80)) for _ in range(300)]
    junk = [" ".join(f"{word}&&&$$$" for word in text.split()) for text in texts[:60]]
    labels = [(i, int(i < 300), 0) for i in range(0, 360, 2)]
    odd = [None, "", "x" * 100_000, "one two three four five " * 9000, texts[0]]
    write(spark, tmp_path, [*texts, *junk, *odd], [*labels, labels[0], (None, 0, 0), (5, None, 0)])
    found = {row.doc_id: row for row in rules.document_quality(spark, str(tmp_path)).collect()}
    assert len(found) == 365
    assert np.mean([found[i].kept == (i < 300) for i in range(1, 360, 2)]) > 0.97
    assert [found[i].base_failed for i in range(360, 365)] == [True, True, True, True, False]
    assert all(tuple(found[i])[1:6] == direct(text or "")[:5] for i, text in enumerate([*texts, *junk, *odd]))


def test_without_labels(spark, tmp_path):
    write(spark, tmp_path, ["word " + " ".join(map(str, range(20))), "short"], [])
    assert {row.doc_id: row.kept for row in rules.document_quality(spark, str(tmp_path)).collect()} == {0: True, 1: False}


def test_forest_counts_every_good_row(spark):
    rows = [(100 + i % 7, 500 + i, i % 3, 0, 0, 1 + i % 5) for i in range(12_000)]
    good = spark.createDataFrame(rows, ", ".join(f"{name} long" for name in rules.STATISTICS)).repartition(3)
    forest = rules.grow_forest(good, trees=3, depth=2)
    known = rules.features(np.array(rows))
    for tree, leaves in enumerate(forest.leaves(known)):
        steps = {0: 0} | {forest.child[tree, node] + side: 1 + (node > 0) for node in range(3) if forest.child[tree, node] for side in (0, 1)}
        for leaf, size in Counter(leaves.tolist()).items():
            assert np.isclose(forest.length[tree, leaf], steps[leaf] + rules.usual_length(size))
