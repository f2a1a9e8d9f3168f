"""Prepares a text corpus for training, from raw documents to token ids.

Each stage takes and returns documents (doc_id, text, lang, source, n_chars)
and works on all that the stage before it kept. `run` writes each stage's
result as Parquet under the session's `spark.checkpoint.dir` and reads it back,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import byte_bpe, languages, mixing, near_duplicates, personal_data
from ticklake.llm.texts import read_table
from ticklake.session import scratch_path


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Texts pass to Python workers and back in batches of about this size, held several times on the way.
BATCH_BYTES = "2m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_own_columns(stage: Stage) -> Stage:
    """Packs further columns of the documents away while a stage runs, so that none clashes with the stage's own.

    A column that the stage adds to its result replaces one of the same name. The session passes texts to Python in
    batches of BATCH_BYTES from then on, since a stage's result is computed only when it is written.
    """
    @wraps(stage)
    def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        own = [F.col(f"`{name}`") for name in docs.columns if name not in COLUMNS]
        if not own:
            return stage(spark, docs, sf_dir)
        found = stage(spark, docs.select(*COLUMNS, F.struct(*own).alias("_own")), sf_dir)
        names = [name for name in found.schema["_own"].dataType.names if name == "_own" or name not in found.columns]
        return found.select(*[name for name in found.columns if name != "_own"], *[F.col("_own")[name].alias(name) for name in names])

    return packed


@with_own_columns
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets `lang` to the predicted language, if any is known to learn from; texts without a letter go."""
    model = languages.learn(docs)
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    if model is None:
        return written
    return languages.predict_language(written, model).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


@with_own_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.keep_one(docs)


@with_own_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    redacted = docs.withColumn("text", personal_data.redacted("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


@with_own_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents until each source has its target; a document drawn twice stands twice."""
    drawn, _, _ = mixing.mix_by_weight(docs.withColumn("size", mixing.word_count(F.col("text"))))
    return drawn.withColumn("source", F.explode("draws")).select(*docs.columns)


@with_own_columns
def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds `token_ids` and `n_tokens`; `text` becomes what the ids decode to, which is the same text."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    coded = docs.withColumn("_coded", byte_bpe.encode_and_decode(F.col("text"), ranks))
    ids, decoded = F.col("_coded.ids"), F.col("_coded.decoded").cast("string")
    return coded.withColumns({"text": decoded, "token_ids": ids, "n_tokens": byte_bpe.count(ids)}).drop("_coded")


STAGES = [
    ("language ID", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
