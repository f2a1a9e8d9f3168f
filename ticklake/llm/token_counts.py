"""Token counts of a document's sections, from one encoding of the whole text.

Sections encoded one by one would not add up to the whole: a token may cross
the line between them. So the text is encoded once, each token is mapped to the
bytes it covers, and these spans are joined to the sections' spans. A token that
crosses a border belongs to the section where it starts (`first`) or to the one
that holds most of it (`most`, the earlier of equals).

Sections are the text's lines, each with its line end. Null and empty texts
have one section without tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.byte_bpe import codec, default_rank_file, read_ranks
from ticklake.llm.texts import octets, read_table

LINE_END = 10


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section; `ends` are where tokens end, `borders` where sections end, both ascending."""
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    owner = np.searchsorted(borders, starts, "right")
    if rule == "most":
        for token in np.flatnonzero(np.searchsorted(borders, ends - 1, "right") > owner):
            edges = np.unique(np.clip(borders, starts[token], ends[token]))
            inside = np.diff(np.concatenate([[starts[token]], edges[edges > starts[token]]]))
            owner[token] += int(np.argmax(inside))
    elif rule != "first":
        raise ValueError(f"unknown rule: {rule}")
    return np.bincount(owner, minlength=len(borders))


def section_tokens(text: Column, ranks: bytes, rule: str = "first") -> Column:
    """Tokens of each line of a text column, as an array."""
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def counted(texts: pa.Array) -> pa.Array:
        encoder, rows = codec(ranks), []
        for value in texts:
            data = octets(value)
            ids = np.frombuffer(encoder.encode(value.as_py()), "<u4")
            breaks = np.flatnonzero(data == LINE_END) + 1
            borders = np.append(breaks[breaks < len(data)], len(data))
            rows.append(attribute(np.cumsum(encoder.lengths[ids]), borders, rule))
        return pa.array(rows, pa.list_(pa.int64()))

    return counted(text)


def document_section_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    ranks = read_ranks(rank_file or default_rank_file())
    counted = read_table(spark, folder, "documents").select("doc_id", section_tokens(F.col("text"), ranks).alias("section_tokens"))
    total = F.aggregate("section_tokens", F.lit(0).cast("long"), lambda sum_, count: sum_ + count)
    return counted.select("doc_id", total.alias("n_tokens"), F.size("section_tokens").cast("long").alias("n_sections"), "section_tokens")
