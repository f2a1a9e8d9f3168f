"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 1_000_000


def key_remainder(key: str, divisor: int) -> Column:
    """A fixed split of rows into `divisor` parts by a hash of their key; null keys belong to part -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(-1))


def share_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About `per_class` rows of each class, chosen by a hash of `key`; all of a smaller class.

    `weight` says how many rows of its class each one stands for. Rows without label or key are left out.
    """
    known = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {row[label]: row["count"] for row in known.groupBy(label).count().collect()}
    if not counts:
        return known.withColumn("weight", F.lit(1.0))
    shares = {value: min(1.0, per_class / count) for value, count in counts.items()}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)]
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(SPREAD)) < share * SPREAD
    return known.where(chosen).withColumn("weight", 1 / share)


def one_label_each(labels: DataFrame, label: str) -> DataFrame:
    """`doc_id` and label; a document labelled more than once has its largest label."""
    return labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))


def sample_labels(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """`doc_id`, label and weight of a bounded sample of `one_label_each`."""
    return share_per_class(one_label_each(labels, label), label, "doc_id", per_class)
