"""Near-duplicate documents by order MinHash, checked by banded alignment.

A text is its sequence of five-word passages, repeats numbered. Each of several
hash functions picks the two passages with the smallest hashes and keeps them in
text order; texts that agree on one such pair are candidates. The alignment of
two candidates is the longest run of common passages in the same order, with a
shift of at most a fifth of the longer text. If its passages cover 80% of the
words of both texts, measured by the longer one, the texts are linked. So a word
changed here and there costs that word only, not the five passages around it.
Classes are connected texts.

Equal texts are one class from the start and are compared once. The hub of a bucket
of candidates is the text that shares most buckets with others. Texts are first
compared with the greatest hub of their buckets, then with those of the other buckets
that are still of another class, so a large class costs one comparison for each of its
texts. Where a bucket's texts are still in several classes, all
its pairs of different classes are then compared, each pair in one bucket only,
so that every two similar texts of a bucket end in one class. Two texts that share 40% of all their
passages, about the least that similar texts do, meet with a chance of 0.98.

Null counts as empty, and empty texts are copies of each other. Texts of fewer
than five words are one passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.texts import POSITION, SHINGLE, mixed, occurrences, octets, read_table, shingles, slices, word_hashes
from ticklake.session import checkpoint_dir, scratch_path

SIMILARITY = 0.8
SKETCHES, PICKED = 24, 2
SEEDS = mixed(np.arange(1, 2 * SKETCHES + 1, dtype=np.uint64)).reshape(2, SKETCHES) | np.uint64(1)

# A block holds about so many texts and passages at most; so many passages are counted at once.
BLOCK_TEXTS, BLOCK_PASSAGES, COUNTED = 500, 500_000, 4096


def passages(data: np.ndarray) -> np.ndarray:
    """Hashes of a text's five-word passages, the n-th occurrence of each told apart."""
    hashes = shingles(word_hashes(data))
    return mixed(hashes + occurrences(hashes).astype(np.uint64) * POSITION[1])


def sketches(found: np.ndarray) -> list[int]:
    """For each hash function, a hash of the passages it picks, in text order."""
    if not len(found):
        return []
    out = np.zeros(SKETCHES, np.uint64)
    for i in range(SKETCHES):
        order = (found ^ SEEDS[0, i]) * SEEDS[1, i]
        picked = np.sort(np.argpartition(order, PICKED - 1)[:PICKED]) if len(found) > PICKED else np.arange(len(found))
        out[i] = (found[picked] * POSITION[: len(picked)]).sum()
    return mixed(out ^ SEEDS[0]).view(np.int64).tolist()


def aligned(places: np.ndarray) -> np.ndarray:
    """Indices of a longest ascending run of different numbers."""
    if (np.diff(places) > 0).all():
        return np.arange(len(places))
    ends: list[int] = []
    last: list[int] = []
    before = np.full(len(places), -1)
    for i, place in enumerate(places.tolist()):
        at = bisect_left(ends, place)
        ends[at : at + 1], last[at : at + 1] = [place], [i]
        before[i] = last[at - 1] if at else -1
    run = [last[-1]]
    while before[run[-1]] >= 0:
        run.append(int(before[run[-1]]))
    return np.array(run[::-1])


def covered_words(places: np.ndarray) -> int:
    """Words in the passages at some ascending places."""
    return int(np.minimum(np.diff(places), SHINGLE).sum()) + SHINGLE if len(places) else 0


def aligned_share(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of the longer text's words that the alignment covers in both texts; 0 if that is surely below `least`."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    words = max(len(one), len(other)) + SHINGLE - 1
    common, first, second = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    if SHINGLE * len(common) < least * words:
        return 0.0
    near = np.abs(first - second) <= (1 - SIMILARITY) * words
    order = np.argsort(first[near])
    first, second = first[near][order], second[near][order]
    run = aligned(second)
    return min(covered_words(first[run]), covered_words(second[run])) / words


@F.arrow_udf(T.StructType().add("n_passages", T.LongType()).add("sketches", T.ArrayType(T.LongType())))
def text_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in chain.from_iterable(map(slices, batches)):
        found = [passages(octets(text)) for text in texts]
        columns = [pa.array(map(len, found), pa.int64()), pa.array(map(sketches, found), pa.list_(pa.int64()))]
        yield pa.StructArray.from_arrays(columns, ["n_passages", "sketches"])


@lru_cache(maxsize=32)
def hub_passages(text: str) -> np.ndarray:
    return passages(np.frombuffer(text.encode(), np.uint8))


@F.arrow_udf(T.DoubleType())
def similarity(texts: pa.Array, hubs: pa.Array) -> pa.Array:
    """Aligned share of each text and its hub."""
    pairs = zip(texts, hubs, strict=True)
    return pa.array([aligned_share(passages(octets(text)), hub_passages(hub.as_py() or "")) for text, hub in pairs], pa.float64())


def connect(links: DataFrame) -> DataFrame:
    """`text_id` and `label`, the smallest id connected to it by `links` (text_id, hub).

    Labels spread along links and then jump to their label's label, so that chains take few steps.
    """
    both = links.select("text_id", "hub").union(links.select(F.col("hub"), F.col("text_id"))).distinct().checkpoint()
    labels = both.groupBy("text_id").agg(F.least(F.min("hub"), F.col("text_id")).alias("label")).checkpoint()
    while True:
        reached = both.join(labels.withColumnRenamed("text_id", "hub"), "hub").groupBy("text_id").agg(F.min("label").alias("reached"))
        nearer = labels.join(reached, "text_id").select("text_id", F.least("label", "reached").alias("near"), F.col("label").alias("before"))
        jumps = nearer.select(F.col("text_id").alias("near"), F.col("near").alias("jump"))
        moved = nearer.join(jumps, "near", "left").select("text_id", "before", F.least("near", "jump").alias("label")).checkpoint()
        labels = moved.select("text_id", "label")
        if moved.where("label <> before").isEmpty():
            return labels


def hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs of a text and the hub of a bucket (text_id, hub, reach), if of different classes and similar length.

    `members` holds a row for each bucket and text, with the text's `label`, `reach` and `n_passages`.
    """
    best = F.max(F.struct("reach", "text_id", "label", "n_passages")).alias("best")
    hubs = members.groupBy("bucket").agg(best, (F.min("label") < F.max("label")).alias("several")).where("several")
    words, hub_words = (F.col(name) + F.lit(SHINGLE - 1) for name in ("n_passages", "best.n_passages"))
    alike = F.least(words, hub_words) >= SIMILARITY * F.greatest(words, hub_words)
    pairs = members.join(hubs, "bucket").where(F.col("label") != F.col("best.label")).where(alike)
    return pairs.select("text_id", F.col("best.text_id").alias("hub"), "best.reach").distinct()


def greatest_hubs(pairs: DataFrame) -> DataFrame:
    """Of each text's pairs the one with the hub of greatest reach."""
    best = pairs.groupBy("text_id").agg(F.max(F.struct("reach", "hub")).alias("best"))
    return best.select("text_id", "best.hub")


def check_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar."""
    hubs = texts.select(F.col("text_id").alias("hub"), F.col("text").alias("hub_text"))
    both = pairs.join(texts, "text_id").join(hubs, "hub")
    return both.where(similarity("text", "hub_text") >= SIMILARITY).select("text_id", "hub")


def open_blocks(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold several classes besides their hub, which has met all others already.

    Only the texts outside a bucket's largest class still have to meet others. They are dealt out to the first
    blocks, those of the largest class to further ones, and each of the first blocks and any block (`one`, `other`)
    are a group of rows. So any two texts of different classes meet in one group, no group grows with its bucket,
    and a large class with a few strangers costs one comparison for each stranger, not one for each pair.
    """
    hubs = members.groupBy("bucket").agg(F.max(F.struct("reach", "text_id"))["text_id"].alias("hub"))
    rest = members.join(hubs, "bucket").where("text_id <> hub").select("bucket", "text_id", "n_passages", "label")
    sizes = rest.groupBy("bucket", "label").agg(F.count("*").alias("texts"), F.sum("n_passages").alias("passages"))
    sums = [F.sum(name).alias(name) for name in ("texts", "passages")]
    several = sizes.groupBy("bucket").agg(*sums, F.max(F.struct("texts", "label", "passages")).alias("main")).where("texts > main.texts")

    def blocks(texts: Column, passages: Column) -> Column:
        return F.ceil(F.greatest(texts / BLOCK_TEXTS, passages / BLOCK_PASSAGES, F.lit(1.0))).cast("int")

    strangers = blocks(F.col("texts") - F.col("main.texts"), F.col("passages") - F.col("main.passages"))
    parts = several.select("bucket", "main.label", strangers.alias("first"), blocks(F.col("main.texts"), F.col("main.passages")).alias("further"))
    dealt = rest.join(parts.withColumnRenamed("label", "main"), "bucket")
    place, own = F.xxhash64("text_id"), F.col("label") == F.col("main")
    block = F.when(own, F.col("first") + F.pmod(place, "further")).otherwise(F.pmod(place, "first")).cast("int")
    last = F.when(own, F.col("first")).otherwise(F.col("first") + F.col("further")) - 1
    met = dealt.select("bucket", "text_id", "label", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("_met"))
    return met.select("bucket", F.least("block", "_met").alias("one"), F.greatest("block", "_met").alias("other"), "block", "text_id", "label")


def common_passages(found: list[np.ndarray]) -> np.ndarray:
    """For each two of some texts, how many passages they have in common."""
    owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
    _, number, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    shared = times[number] > 1
    owner, number = owner[shared], np.unique(number[shared], return_inverse=True)[1]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    counts = np.zeros((len(found), len(found)), np.float32)
    for start in range(0, int(number.max(initial=-1)) + 1, COUNTED):
        part = slice(*np.searchsorted(number, [start, start + COUNTED]))
        held = np.zeros((len(found), COUNTED), np.float32)
        held[owner[part], number[part] - start] = 1
        counts += held @ held.T
    return counts


def most_covered(found: list[np.ndarray]) -> np.ndarray:
    """For each two of some texts, an upper bound of the words that their common passages cover in either text.

    A run of common passages adds one word for each passage and four more. Where two passages follow each other in
    both texts, the second starts no run.
    """
    following = [mixed(x[:-1] * POSITION[0] + x[1:]) for x in found]
    return SHINGLE * common_passages(found) - (SHINGLE - 1) * common_passages(following)


def met_before(sketched: np.ndarray, bucket: int) -> np.ndarray:
    """For each two texts of a bucket, whether they share an earlier one; `sketched` has a row of buckets for each text."""
    met = np.zeros((len(sketched), len(sketched)), bool)
    for column in sketched.T[: int(np.argmax(sketched[0] == bucket))]:
        met |= np.equal.outer(column, column)
    return met


def block_links(rows: pa.Table) -> pa.Table:
    """Links between the classes of a group of `open_blocks`, enough to connect all similar texts.

    The rows also have `text` and `sketches`. Texts that share several buckets are compared in the first of them only.
    """
    fresh = ~met_before(rows["sketches"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES), rows["bucket"][0].as_py())
    label = np.unique(rows["label"].to_numpy(), return_inverse=True)[1]
    fresh &= np.not_equal.outer(label, label)
    needed = fresh.any(axis=1)
    rows, label, fresh = rows.filter(pa.array(needed)), label[needed], fresh[needed][:, needed]
    if not len(rows):
        return pa.table({"text_id": pa.array([], pa.string()), "hub": pa.array([], pa.string())})
    found = [passages(octets(text)) for text in rows["text"]]
    words = np.array([len(x) for x in found]) + SHINGLE - 1
    block, within = rows["block"].to_numpy(), rows["one"][0] == rows["other"][0]
    longer = np.maximum.outer(words, words)
    possible = fresh & (most_covered(found) >= SIMILARITY * longer) & (np.minimum.outer(words, words) >= SIMILARITY * longer)
    links = []
    for i, j in zip(*np.nonzero(np.triu(possible, 1))):
        if label[j] != label[i] and (within or block[j] != block[i]) and aligned_share(found[i], found[j]) >= SIMILARITY:
            links.append((i, j))
            label[label == label[j]] = label[i]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"text_id": rows["text_id"].take(pa.array(ends[:, 0])), "hub": rows["text_id"].take(pa.array(ends[:, 1]))})


def with_text_id(documents: DataFrame) -> DataFrame:
    return documents.withColumn("text_id", F.md5(F.coalesce("text", F.lit(""))))


def first_copies(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The row of each `chosen` text (text_id, first_id) with its smallest doc_id.

    Rows meet by text and doc_id together, so that many copies of a text don't meet in one task.
    """
    key = F.md5(F.concat_ws(" ", "text_id", "first_id")).alias("_row")
    rows = texts.withColumn("_row", F.md5(F.concat_ws(" ", "text_id", "doc_id")))
    return rows.join(chosen.select(key), "_row").dropDuplicates(["_row"]).drop("_row")


def classes(documents: DataFrame) -> DataFrame:
    """Each distinct text's `text_id` (a digest), `first_id` (its smallest doc_id) and `label` of its class."""
    spark = documents.sparkSession
    checkpoint_dir(spark)
    path = scratch_path(spark, "near-duplicates")
    texts = with_text_id(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    texts.select("doc_id", "text_id", text_sketches("text").alias("sketch")).groupBy("text_id").agg(
        F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch")
    ).write.parquet(f"{path}/sketches")
    distinct = spark.read.parquet(f"{path}/sketches")

    spread = distinct.select("text_id", "sketch.n_passages", F.explode("sketch.sketches").alias("bucket"))
    spread.join(spread.groupBy("bucket").count().where("count > 1"), "bucket").write.parquet(f"{path}/buckets")
    shared = spark.read.parquet(f"{path}/buckets")
    reach = shared.groupBy("text_id").agg(F.sum("count").alias("reach"))
    members = shared.drop("count").join(reach, "text_id")
    first_copies(texts, distinct.join(reach, "text_id")).select("text_id", "text").write.parquet(f"{path}/texts")
    candidates = spark.read.parquet(f"{path}/texts")

    def labelled() -> DataFrame:
        labels = connect(spark.read.parquet(f"{path}/links"))
        return members.join(labels, "text_id", "left").withColumn("label", F.coalesce("label", "text_id"))

    greatest_hubs(hub_pairs(members.withColumn("label", F.col("text_id")))).write.parquet(f"{path}/pairs")
    first = spark.read.parquet(f"{path}/pairs")
    check_pairs(first, candidates).write.parquet(f"{path}/links/turn=1")
    others = hub_pairs(labelled()).join(first, ["text_id", "hub"], "left_anti")
    check_pairs(others, candidates).write.parquet(f"{path}/links/turn=2")
    sketched = distinct.select("text_id", "sketch.sketches")
    blocks = open_blocks(labelled()).join(sketched, "text_id").join(candidates, "text_id").groupBy("bucket", "one", "other")
    blocks.applyInArrow(block_links, "text_id string, hub string").write.parquet(f"{path}/links/turn=3")
    labels = connect(spark.read.parquet(f"{path}/links"))
    return distinct.join(labels, "text_id", "left").select("text_id", "first_id", F.coalesce("label", "text_id").alias("label"))


def keep_one(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id."""
    first = F.min(F.struct(F.isnull("first_id"), "first_id", "text_id")).alias("first")
    kept = classes(documents).groupBy("label").agg(first).select("first.text_id", "first.first_id")
    return first_copies(with_text_id(documents), kept).select(*documents.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document: the smallest doc_id of the documents nearly equal to it."""
    documents = read_table(spark, folder, "documents")
    found = classes(documents)
    by_text = found.join(found.groupBy("label").agg(F.min("first_id").alias("class_id")), "label").select("text_id", "class_id")
    return with_text_id(documents).select("doc_id", "text_id").join(by_text, "text_id").select("doc_id", "class_id")
