"""Quality rules: counts that tell junk from prose, and an isolation forest over them.

Every text gets rule statistics (words, symbols, repeated lines and passages).
An isolation forest is grown on the statistics of all labelled good documents; junk
lies apart from them, so random splits isolate it after few steps. The path
length below which a document is dropped is the one that best separates all
labelled good from all labelled bad rows. Both are fitted in Spark, from a few
numbers for each node of the trees and for each path length.

Null and empty texts have no words and fail the base rules. Without labelled
rows of both kinds the forest drops nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.samples import one_label_each
from ticklake.llm.texts import SEPARATOR, SHINGLE, octets, read_table, runs, shingles, span_hashes
from ticklake.session import scratch_path

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
BLANKS = b" \t\n\x0b\x0c\r"

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
FEATURES = 4


def count_repeats(windows: np.ndarray) -> int:
    """Words inside windows of five words that the text holds twice or more."""
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice)
    return int(np.minimum(np.diff(starts), SHINGLE).sum()) + SHINGLE if len(starts) else 0


def text_statistics(data: np.ndarray) -> tuple[int, ...]:
    """The rule statistics of one text, in the order of STATISTICS."""
    outside = SEPARATOR[data]
    starts, ends = runs(outside)
    lines = [line for line in data.tobytes().split(b"\n") if line.strip(BLANKS)]
    letters = np.count_nonzero(~outside & (data & 0xC0 != 0x80))
    repeats = count_repeats(shingles(span_hashes(data, starts, ends))) if len(starts) > SHINGLE else 0
    return len(starts), letters, np.count_nonzero(SYMBOL[data]), len(lines) - len(set(lines)), repeats, len(lines)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def rule_statistics(texts: pa.Array) -> pa.Array:
    """Rule statistics of a column of texts."""
    rows = np.array([text_statistics(octets(value)) for value in texts], np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], STATISTICS)


def features(stats: np.ndarray) -> np.ndarray:
    """What the forest splits on: word length, and symbols, repeated lines and repeated words as shares."""
    words, letters, symbols, dup_lines, repeats, lines = stats.T.astype(float)
    some = np.maximum(words, 1)
    return np.stack([letters / some, symbols / some, dup_lines / np.maximum(lines, 1), repeats / some], axis=1)


@dataclass
class IsolationForest:
    """Trees as arrays: for each tree and node the feature, cut, first child and path length."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    length: np.ndarray

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that each row falls into."""
        every = np.arange(len(rows))
        for feature, cut, child in zip(self.feature, self.cut, self.child, strict=True):
            node = np.zeros(len(rows), np.int64)
            while (inner := child[node] > 0).any():
                node = np.where(inner, child[node] + (rows[every, feature[node]] >= cut[node]), node)
            yield node

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row, to a thousandth; short ones are anomalies."""
        total = np.zeros(len(rows))
        for length, node in zip(self.length, self.leaves(rows), strict=True):
            total += length[node]
        return np.round(total / len(self.length), 3)


def usual_length(rows: int) -> float:
    """Mean path length still to go in a leaf that holds several rows."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 1 else 0.0


def leaf_ranges(good: DataFrame, forest: IsolationForest, fresh: np.ndarray) -> list[tuple]:
    """Rows, and smallest and largest features, of the leaves from number `fresh` of each tree on (tree, node, ...)."""
    lows, highs = ([f"{end}{i}" for i in range(FEATURES)] for end in ("low", "high"))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(np.stack([column.to_numpy() for column in batch.columns], axis=1))
            found = []
            for tree, node in enumerate(forest.leaves(rows)):
                order = np.argsort(node)
                order = order[np.searchsorted(node[order], fresh[tree]) :]
                if len(order):
                    nodes, starts, sizes = np.unique(node[order], return_index=True, return_counts=True)
                    ends = [end.reduceat(rows[order], starts) for end in (np.minimum, np.maximum)]
                    found.append(np.column_stack([np.full(len(nodes), tree), nodes, sizes, *ends]))
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found).T)), ["tree", "node", "size", *lows, *highs])

    kind = ", ".join(f"{name} double" for name in ("tree", "node", "size", *lows, *highs))
    parts = good.select(*STATISTICS).mapInArrow(ranges, kind).groupBy("tree", "node")
    return sorted(map(tuple, parts.agg(F.sum("size"), *map(F.min, lows), *map(F.max, highs)).collect()))


def grow_forest(good: DataFrame, trees: int = 100, depth: int = 8, seed: int = 7) -> IsolationForest:
    """Trees of random splits over all rows of `good`, grown level by level.

    Cuts fall in the range of a node's rows, widened on each side by a quarter of the range of all rows, so a row
    beyond everything seen is split off early.
    """
    rng = np.random.default_rng(seed)
    feature, child = np.zeros((2, trees, 2 ** (depth + 1)), np.int64)
    cut, length = np.zeros((2, trees, 2 ** (depth + 1)))
    forest = IsolationForest(feature, cut, child, length)
    used, fresh, margin = np.ones(trees, np.int64), np.zeros(trees, np.int64), None
    for level in range(depth + 1):
        leaves = leaf_ranges(good, forest, fresh)
        fresh = used.copy()
        for tree, node, size, *ends in leaves:
            tree, node, (low, high) = int(tree), int(node), np.reshape(ends, (2, FEATURES))
            margin = np.maximum(high - low, 1e-3) / 4 if margin is None else margin
            length[tree, node] = level + usual_length(size)
            if level < depth and size > 1:
                by, at = rng.integers(FEATURES), used[tree]
                feature[tree, node], child[tree, node] = by, at
                cut[tree, node] = rng.uniform(low[by] - margin[by], high[by] + margin[by])
                length[tree, at : at + 2] = level + 1
                used[tree] += 2
    return forest


def best_threshold(lengths: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The path length that keeps most good and drops most bad rows; 0 if either kind is missing.

    `lengths` ascend; `good` and `bad` count the rows of each length.
    """
    if not good.sum() or not bad.sum():
        return 0.0
    gain = np.cumsum(bad / bad.sum() - good / good.sum())
    at = int(np.argmax(gain))
    return float(lengths[at : at + 2].mean()) if gain[at] > 0 else 0.0


def failed_base(n_words: Column, n_repeat_words: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def judge(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds `base_failed`, `path_length` and `kept` to a table of `doc_id` and rule statistics.

    `labels` holds `doc_id` and `quality` (1 good, 0 bad). Every labelled document that passes the base rules counts,
    for the forest as for its threshold.
    """
    spark = statistics.sparkSession
    judged = statistics.withColumn("base_failed", failed_base(F.col("n_words"), F.col("n_repeat_words")))
    path = scratch_path(spark, "labelled-statistics")
    known = judged.where("NOT base_failed").join(one_label_each(labels, "quality"), "doc_id")
    known.select(*STATISTICS, (F.col("quality") != 0).alias("good")).write.parquet(path)
    known = spark.read.parquet(path)
    forest = grow_forest(known.where("good"))

    @F.arrow_udf("double")
    def path_length(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.path_lengths(features(np.stack([column.to_numpy(zero_copy_only=False) for column in columns], axis=1))))

    # Lengths are rounded, so there are some ten thousand of them at most.
    by_length = known.groupBy(path_length(*STATISTICS).alias("length")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    threshold = best_threshold(*by_length.orderBy("length").toPandas().to_numpy(float).T)
    return judged.withColumn("path_length", path_length(*STATISTICS)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("path_length") >= threshold)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    path = scratch_path(spark, "rule-statistics")
    documents = read_table(spark, folder, "documents")
    documents.select("doc_id", rule_statistics("text").alias("stats")).select("doc_id", "stats.*").write.parquet(path)
    judged = judge(spark.read.parquet(path), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length"
    )
