"""Toxicity of texts: boosted trees over a few dense features, with calibrated scores.

Labelled documents of each kind are dealt evenly over three parts. The first part
teaches a lexicon: word beginnings that occur far more often in toxic texts.
The second fits gradient-boosted trees on densities of lexicon words, how close
they stand to "you", capitals, punctuation and disguised words. The third maps
the trees' output to the share of toxic texts by isotonic regression.

Null and empty texts get the features of a text without words, and so a score
like any other. With fewer than three labelled texts of a kind there is nothing
to learn from in some part, and every score is the share of toxic labels, 0 without labels.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.samples import key_remainder, sample_labels
from ticklake.llm.texts import octets, read_table
from ticklake.session import scratch_path

# "You" and its forms in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    ["you", "your", "yours", "yourself", "u", "ur", "tu", "toi", "te", "ton", "ta", "vous", "votre", "vos"]
    + ["du", "dich", "dir", "dein", "deine", "ihr", "euch", "usted", "ustedes", "tú", "ti", "vosotros"]
)
NEAR = 5

STEMS = (3, 4, 5, 6, 12)
MIN_DOCUMENTS, MIN_RATIO, LEXICON = 3, 8.0, 5000

EDGES = " \t\r\n\v\f.,;:!?\"'()[]{}<>|/\\-_*#%&$«»¿¡…"
DISGUISED = re.compile(r"[^\W\d_]+[\d@$*!#%&+|]+[^\W\d_]+")
UPPER, LOWER = np.arange(65, 91), np.arange(97, 123)
SHOUTS, SIGNS = list(b"!?"), list(b"#*$%&|<>@~^_=+")

CACHED = 300_000


def stems(word: str) -> set[str]:
    """Beginnings of a word by which the lexicon may know it; a whole word ends with a full stop."""
    return {word[:size] for size in STEMS if len(word) > size} | {f"{word}."} if word else set()


@F.arrow_udf(T.ArrayType(T.StringType()))
def text_stems(texts: pa.Array) -> pa.Array:
    """The distinct stems of each text's words."""
    def found(text: str | None) -> list[str]:
        return list(set().union(*(stems(word.strip(EDGES)) for word in set((text or "").lower().split()))))

    return pa.array([found(text.as_py()) for text in texts], pa.list_(pa.string()))


class Words(dict):
    """For each word as written in lower case: its weight in the lexicon, -1 for forms of "you"."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, written: str) -> float:
        word = written.strip(EDGES)
        value = -1.0 if word in SECOND_PERSON else max((self.lexicon.get(stem, 0.0) for stem in stems(word)), default=0.0)
        if len(self) < CACHED:
            self[written] = value
        return value


def describe(text: str, data: np.ndarray, words: Words) -> list[float]:
    """The features of one text."""
    values = np.fromiter(map(words.__getitem__, text.lower().split()), float)
    hits, you = np.flatnonzero(values > 0), np.flatnonzero(values < 0)
    near = np.searchsorted(you, hits + NEAR, "right") - np.searchsorted(you, hits - NEAR, "left")
    signs = np.bincount(data, minlength=256)
    letters, size, count = signs[UPPER].sum() + signs[LOWER].sum(), max(1, len(data)), max(1, len(values))
    return [
        len(hits), len(hits) / count, values[hits].max(initial=0), values[hits].sum(), np.count_nonzero(near), len(you) / count,
        signs[UPPER].sum() / max(1, letters), signs[SHOUTS].sum() / size, signs[SIGNS].sum() / size,
        len(DISGUISED.findall(text)) / count if signs[SIGNS + SHOUTS + list(b"0123456789")].any() else 0.0, np.log1p(len(values)),
    ]


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """The feature vector of a text column."""
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def described(texts: pa.Array) -> pa.Array:
        words = Words(lexicon)
        return pa.array([describe(value.as_py() or "", octets(value), words) for value in texts], pa.list_(pa.float64()))

    return array_to_vector(described(text))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log odds of the stems that mark toxic texts, the strongest LEXICON at most."""
    totals = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    seen = labelled.select("toxic", F.explode(text_stems("text")).alias("stem")).groupBy("stem")
    counts = seen.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    ratio = (F.col("bad") + 0.1) / max(1, totals.get(1, 0)) / ((F.col("all") - F.col("bad") + 0.5) / max(1, totals.get(0, 0)))
    marks = counts.where(F.col("bad") >= MIN_DOCUMENTS).select("stem", "bad", ratio.alias("ratio")).where(F.col("ratio") >= MIN_RATIO)
    best = marks.orderBy(F.desc(F.log("ratio") * F.log1p("bad")), "stem").limit(LEXICON)
    return {row.stem: float(np.log(row.ratio)) for row in best.collect()}


def score_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """Adds `score` to documents, learning from `labels` (doc_id, toxic 0 or 1), about `per_class` rows of each kind."""
    spark = documents.sparkSession
    # Each class is dealt evenly over the parts; the sample is bounded, so ranking it is too.
    deal = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", F.lit("part")), "doc_id")
    part = F.element_at(F.array(*map(F.lit, ("words", "trees", "scale", "words", "trees"))), F.row_number().over(deal) % 5 + 1)
    chosen = sample_labels(labels, "toxic", per_class).withColumn("part", part)
    path = scratch_path(spark, "toxicity-sample")
    documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").write.parquet(path)
    sample = spark.read.parquet(path)
    lexical, fitting, checking = (sample.where(F.col("part") == name) for name in ("words", "trees", "scale"))
    kinds = sample.groupBy("part").agg(F.count_distinct("toxic").alias("kinds")).collect()
    if [row.kinds for row in kinds] != [2, 2, 2]:
        share = sample.agg(F.sum(F.col("toxic") * F.col("weight")) / F.sum("weight")).first()[0]
        return documents.withColumn("score", F.lit(float(share or 0)))
    lexicon = learn_lexicon(lexical)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, seed=5, featuresCol="_features", predictionCol="_class").fit(
        fitting.select(F.col("toxic").cast("double"), features(F.col("text"), lexicon).alias("_features"))
    )
    trees.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    likely = vector_to_array("_probability")[1]
    seen = trees.transform(checking.select("toxic", "weight", features(F.col("text"), lexicon).alias("_features")))
    calibration = IsotonicRegression(featuresCol="likely", labelCol="toxic", weightCol="weight").fit(
        seen.select(F.col("toxic").cast("double"), "weight", likely.alias("likely"))
    )
    bounds, shares = calibration.boundaries.toArray(), calibration.predictions.toArray()

    @F.arrow_udf(T.DoubleType())
    def calibrated(values: pa.Array) -> pa.Array:
        return pa.array(np.interp(values.to_numpy(), bounds, shares))

    scored = trees.transform(documents.withColumn("_features", features(F.col("text"), lexicon)))
    return scored.select(*[scored[name] for name in documents.columns], calibrated(likely).alias("score"))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    held_out = key_remainder("doc_id", 4) == 2
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, read_table(spark, folder, "labels").where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
