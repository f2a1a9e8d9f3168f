"""Mixes documents of several sources so that each source gets its target of words.

A document may belong to several sources. Documents are counted by membership
pattern, the set of their sources. A minimum-cost flow then sends each
pattern's words to its sources: the first use of a document is free and each
repetition costs more than the one before, so nothing is repeated while unused
text is left. Within a pattern documents stand in a seeded random order, and
each source takes its share of that order, whole documents at a time.

Null and empty texts have no words and are never drawn. A source that is null
is a source of its own. The same seed draws the same documents.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.texts import read_table
from ticklake.session import checkpoint_dir

MOST_USES = 2
BINS = 4096
WEIGHTS = (3, 1, 2)

# How many words of a membership pattern each of its sources gets.
PLAN = pa.schema({"sources": pa.list_(pa.string()), "shares": pa.list_(pa.struct({"source": pa.string(), "words": pa.int64()}))})


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def word_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float) -> dict[str | None, float]:
    """Shares `total` by weight; what a source can't hold at MOST_USES times its size goes to the others by weight."""
    targets, left, open_sources = {}, total, set(sizes)
    while open_sources:
        weight = sum(weights[name] for name in open_sources)
        full = {name for name in open_sources if left * weights[name] / weight >= MOST_USES * sizes[name]}
        if not full:
            return targets | {name: left * weights[name] / weight for name in open_sources}
        targets |= {name: float(MOST_USES * sizes[name]) for name in full}
        left = max(0.0, total - sum(targets.values()))
        open_sources -= full
    return targets


class Flow:
    """A network whose cheapest flow is found along shortest paths, one at a time."""

    def __init__(self):
        self.edges: list[list] = []  # end, capacity left, cost; each edge is followed by its reverse
        self.out: dict[object, list[int]] = {}

    def connect(self, start: object, end: object, capacity: int, cost: int) -> int:
        for node, to, room, price in ((start, end, capacity, cost), (end, start, 0, -cost)):
            self.out.setdefault(node, []).append(len(self.edges))
            self.edges.append([to, room, price])
        return len(self.edges) - 2

    def fill(self, start: object, end: object) -> None:
        """Sends as much as possible at the least cost."""
        height = dict.fromkeys(self.out, 0)
        while path := self._shortest(start, end, height):
            room = min(self.edges[edge][1] for edge in path)
            for edge in path:
                self.edges[edge][1] -= room
                self.edges[edge ^ 1][1] += room

    def _shortest(self, start: object, end: object, height: dict[object, int]) -> list[int]:
        cost, came, order = {start: 0}, {}, count()
        queue = [(0, next(order), start)]
        while queue:
            so_far, _, node = heappop(queue)
            if so_far > cost[node]:
                continue
            for edge in self.out.get(node, ()):
                to, room, price = self.edges[edge]
                if room and (further := so_far + price + height[node] - height[to]) < cost.get(to, float("inf")):
                    cost[to], came[to] = further, edge
                    heappush(queue, (further, next(order), to))
        most = max(cost.values())
        for node in height:
            height[node] += cost.get(node, most)
        path = []
        while end in came:
            path.append(came[end])
            end = self.edges[came[end] ^ 1][0]
        return path


def route(patterns: dict[tuple, int], targets: dict[str | None, float]) -> dict[tuple, list[tuple[str | None, int]]]:
    """Words that each pattern gives to its sources, by minimum-cost flow; use n of a text costs n squared less one."""
    flow, links = Flow(), {}
    for pattern, size in patterns.items():
        for use in range(MOST_USES):
            flow.connect("texts", ("pattern", pattern), size, use * (use + 2))
        for name in pattern:
            links[pattern, name] = flow.connect(("pattern", pattern), ("source", name), MOST_USES * size, 0)
    for name, target in targets.items():
        flow.connect(("source", name), "mix", round(target), 0)
    flow.fill("texts", "mix")
    return {pattern: [(name, flow.edges[links[pattern, name] ^ 1][1]) for name in pattern] for pattern in patterns}


def place(documents: DataFrame, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """Gives documents (with sorted `sources`, and `size` in words) a random order and a hash range of it."""
    return documents.withColumn("_order", F.xxhash64(key, F.lit(seed))).withColumn("_bin", F.pmod("_order", F.lit(BINS)))


def range_totals(placed: DataFrame) -> DataFrame:
    """Words of each pattern by hash range: BINS rows a pattern at most, kept in the checkpoint folder."""
    checkpoint_dir(placed.sparkSession)
    return placed.groupBy("sources", "_bin").agg(F.sum("size").alias("_words")).checkpoint()


def pattern_sizes(totals: DataFrame) -> dict[tuple, int]:
    """Words by membership pattern; there are as many patterns as combinations of sources in use."""
    return {tuple(row.sources): row.size for row in totals.groupBy("sources").agg(F.sum("_words").alias("size")).collect()}


def draw(placed: DataFrame, totals: DataFrame, targets: dict[str | None, float]) -> DataFrame:
    """Adds `draws`: the sources for which a document is taken, once for each time.

    Nearly every hash range belongs to the same sources as a whole, which a small lookup tells without moving a
    document. Only in ranges where a source's share ends do documents need running totals. These start from those of
    the ranges before, so that no pattern's documents meet in one task.
    """
    routed = route(pattern_sizes(totals), targets)
    rows = [{"sources": pattern, "shares": [{"source": name, "words": words} for name, words in shares]} for pattern, shares in routed.items()]
    # An Arrow table needs no Python workers, which would stay in memory beside those of other steps.
    plan = placed.sparkSession.createDataFrame(pa.Table.from_pylist(rows, PLAN))
    # Uses follow each other on one line of words; each source owns a stretch of it, and a use belongs to where its middle lies.
    ends = F.transform(F.col("shares"), lambda _, i: F.aggregate(F.slice("shares", 1, i + 1), F.lit(0).cast("long"), lambda a, x: a + x["words"]))

    def owners(place: Column) -> Column:
        """For each use of what stands at a place, the index of the share that it belongs to."""
        uses = F.array(*map(F.lit, range(MOST_USES)))
        return F.transform(uses, lambda use: F.size(F.filter("_ends", lambda end: end <= use * F.col("_all") + place)))

    def names(found: Column) -> Column:
        shares = F.transform(found, lambda at: F.get("shares", at))
        return F.transform(F.filter(shares, F.isnotnull), lambda x: x["source"])

    order = Window.partitionBy("sources").orderBy("_bin")
    ranges = totals.select(
        "sources", "_bin", (F.sum("_words").over(order) - F.col("_words")).alias("_start"), F.sum("_words").over(order).alias("_end"),
        F.sum("_words").over(Window.partitionBy("sources")).alias("_all"),
    ).join(F.broadcast(plan), "sources").withColumn("_ends", ends)
    first, last = owners(F.col("_start")), owners(F.col("_end"))
    ranges = ranges.withColumn("_whole", F.when(first == last, names(first))).checkpoint()

    # Neighbouring ranges of the same sources are one step, so a pattern has few steps, and few ranges are split.
    new = (F.row_number().over(order) == 1) | ~F.col("_whole").eqNullSafe(F.lag("_whole").over(order))
    steps = ranges.select("sources", F.struct("_bin", "_whole").alias("_step"), new.alias("_new")).where("_new")
    steps = steps.groupBy("sources").agg(F.sort_array(F.collect_list("_step")).alias("_steps"))
    step = F.element_at(F.filter("_steps", lambda x: x["_bin"] <= F.col("_bin")), -1)
    whole = placed.join(F.broadcast(steps), "sources").withColumn("_drawn", step["_whole"]).where("_drawn IS NOT NULL")

    split = ranges.where("_whole IS NULL").drop("_whole")
    bins = [row[0] for row in split.select("_bin").distinct().collect()]
    within = Window.partitionBy("sources", "_bin").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, 0)
    parted = placed.where(F.col("_bin").isin(bins)).join(F.broadcast(split), ["sources", "_bin"]).withColumn("_upto", F.sum("size").over(within))
    parted = parted.withColumn("_drawn", names(owners(F.col("_start") + F.col("_upto") - F.col("size") / 2)))

    kept = [f"`{name}`" for name in placed.columns if name not in ("sources", "_order", "_bin")]
    draws = F.when(F.col("size") > 0, F.col("_drawn")).otherwise(F.array()).alias("draws")
    return whole.select(*kept, draws).unionByName(parted.select(*kept, draws))


def mix_by_weight(documents: DataFrame, share: float = 1.5) -> tuple[DataFrame, dict, dict]:
    """`documents` (with `source` and `size`) with `draws`; the sources' sizes and targets.

    Sources in order of their names, null last, weigh 3, 1, 2 and so on, and get `share` times all words together.
    """
    placed = place(documents.withColumn("sources", F.array("source")))
    totals = range_totals(placed)
    sizes = {name: size for (name,), size in pattern_sizes(totals).items()}
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: WEIGHTS[i % len(WEIGHTS)] for i, name in enumerate(names)}
    targets = word_targets(sizes, weights, share * sum(sizes.values()))
    return draw(placed, totals, targets), sizes, targets


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    drawn, sizes, targets = mix_by_weight(documents)
    rows = [(name, sizes[name], targets[name]) for name in sizes]
    sources = spark.createDataFrame(rows, "name string, source_size long, target double")
    return drawn.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "source"
    )
