import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ticklake.llm import mixing


def write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string").write.parquet(f"{folder}/documents.parquet")


def test_taken_words_come_near_targets(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "é", "z", None]), "x") for i in range(3000)]
    write(spark, tmp_path, rows + [(5000, None, "a", "x"), (5001, "", "void", "x"), rows[0]])
    found = mixing.document_mix(spark, str(tmp_path)).collect()
    assert len(found) == 3003
    by_source = {}
    for row in found:
        by_source.setdefault(row.source, []).append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    total = sum(row.size for row in found)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(1.5 * total)
    for own in by_source.values():
        assert own[0].source_size == sum(row.size for row in own) and own[0].target <= 2 * own[0].source_size
        assert sum(row.taken for row in own) == pytest.approx(own[0].target, abs=40)
    assert sorted(found, key=str) == sorted(mixing.document_mix(spark, str(tmp_path)).collect(), key=str)


def test_targets_share_what_is_left():
    sizes, weights = {"a": 10, "b": 100, "c": 100, "d": 0}, {"a": 3, "b": 1, "c": 2, "d": 1}
    assert mixing.word_targets(sizes, weights, 170) == {"d": 0, "a": 20, "b": 50, "c": 100}
    assert mixing.word_targets({"a": 0}, {"a": 3}, 0) == {"a": 0}
    assert mixing.word_targets({}, {}, 0) == {}


def test_flow_is_cheapest():
    patterns, targets = {("a",): 3, ("a", "b"): 4, ("b",): 1}, {"a": 5, "b": 6}

    def cost(size, used):
        return 3 * max(0, used - size)

    def best():
        for a1, a2, b2, b3 in product(range(7), range(9), range(9), range(3)):
            if a1 + a2 == 5 and b2 + b3 == 6 and a2 + b2 <= 8:
                yield cost(3, a1) + cost(4, a2 + b2) + cost(1, b3)

    routed = mixing.route(patterns, targets)
    assert sum(words for shares in routed.values() for name, words in shares if name == "a") == 5
    assert sum(words for shares in routed.values() for name, words in shares if name == "b") == 6
    assert sum(cost(patterns[x], sum(words for _, words in shares)) for x, shares in routed.items()) == min(best())


def test_overlapping_sources(spark):
    rows = [(i, sources, 1) for i in range(200) for sources in (["a"], ["a", "b"])]
    documents = mixing.place(spark.createDataFrame(rows, "doc_id long, sources array<string>, size long"))
    drawn = mixing.draw(documents, mixing.range_totals(documents), {"a": 250.0, "b": 150.0})
    used = {row.source: row["count"] for row in drawn.select(F.explode("draws").alias("source")).groupBy("source").count().collect()}
    assert used == pytest.approx({"a": 250, "b": 150}, abs=2)


def test_documents_are_not_moved(spark, tmp_path):
    rows = [(i, "w " * (i % 30 + 1), "abc"[i % 3], "x") for i in range(20_000)]
    write(spark, tmp_path, rows)
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumn("size", mixing.word_count(F.col("text")))
    drawn, _, targets = mixing.mix_by_weight(documents.withColumn("task", F.spark_partition_id()))
    stayed = drawn.where(F.spark_partition_id() == F.col("task")).count()
    assert drawn.count() == 20_000 and stayed > 19_900
    taken = drawn.select("size", F.explode("draws").alias("name")).groupBy("name").agg(F.sum("size").alias("words")).collect()
    assert {row.name: row.words for row in taken} == pytest.approx(targets, abs=60)


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, [])
    assert mixing.document_mix(spark, str(tmp_path)).collect() == []
