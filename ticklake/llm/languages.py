"""Language of texts, in two steps: the language family, then the language within it.

Texts are described by how often each run of three bytes occurs in their lower-case
letters. A multinomial model tells families apart; within a family, one linear support
vector machine for each pair of languages votes. Texts that are null or have no letter
are `und`, with score 0. So is every text when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.samples import key_remainder, share_per_class
from ticklake.llm.texts import BLOCK, octets, read_table
from ticklake.session import scratch_path

UNKNOWN = "und"

# Families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

SIZE = 4096
# So many texts at a time are described, 8 MB of features.
FEATURE_ROWS = 250
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def trigrams(data: np.ndarray) -> np.ndarray:
    """Root shares of the text's letter trigrams, as a vector of length 1."""
    counts = np.zeros(SIZE)
    for start in range(0, len(data), BLOCK):
        part = data[start : start + BLOCK + 2]
        letters = np.where(LETTER[part], part, 0).astype(np.uint32)
        codes = letters[:-2] * 40503 + letters[1:-1] * 9973 + letters[2:] * 251
        counts += np.bincount((codes ^ (codes >> 11)) % SIZE, letters[1:-1] > 0, SIZE)
    return np.sqrt(counts / max(1, counts.sum()))


def feature_rows(texts: pa.Array) -> np.ndarray:
    return np.stack([trigrams(octets(text)) for text in pc.utf8_lower(texts)]) if len(texts) else np.zeros((0, SIZE))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def trigram_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The trigrams of each text, a few texts at a time: features take much more memory than texts."""
    for texts in batches:
        for start in range(0, len(texts), FEATURE_ROWS):
            rows = feature_rows(texts[start : start + FEATURE_ROWS])
            yield pa.ListArray.from_arrays(np.arange(0, rows.size + 1, SIZE, np.int32), rows.ravel())


def with_trigrams(sample: DataFrame) -> DataFrame:
    """`lang` and the vector `features` of texts, without the trigrams that a text lacks: most of them."""
    dense = sample.select("lang", array_to_vector(trigram_features("text")).alias("dense"))
    sized = VectorSizeHint(inputCol="dense", size=SIZE, handleInvalid="optimistic").transform(dense)
    found = VectorAssembler(inputCols=["dense"], outputCol="features").transform(sized)
    return found.select("lang", F.col("features").alias("features", metadata={}))


@dataclass
class LanguageModel:
    """Weights with the intercept last: one column for each family, and for each pair of related languages."""

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and how sure it is: the family's share times the weakest vote for the language."""
        rows = np.hstack([features, np.ones((len(features), 1))])
        scores = rows @ self.family_weights
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        languages, sure = np.empty(len(rows), object), np.zeros(len(rows))
        for column, members in enumerate(self.families.values()):
            own = np.flatnonzero(shares.argmax(axis=1) == column)
            votes, weakest = np.zeros((len(own), len(members))), np.ones((len(own), len(members)))
            for first, second in combinations(range(len(members)), 2):
                chance = 1 / (1 + np.exp(-2 * rows[own] @ self.pair_weights[members[first], members[second]]))
                for at, value in ((first, chance), (second, 1 - chance)):
                    votes[:, at] += value
                    weakest[:, at] = np.minimum(weakest[:, at], value)
            best = votes.argmax(axis=1)
            languages[own] = np.array(members, object)[best]
            sure[own] = shares[own, column] * weakest[np.arange(len(own)), best]
        return languages, sure


def learn(documents: DataFrame, per_language: int = 1500) -> LanguageModel | None:
    """A model of the languages in `lang`, from about `per_language` texts of each; None without any."""
    chosen = share_per_class(documents.where(F.col("text").rlike(r"\p{L}")), "lang", "doc_id", per_language)
    path = scratch_path(documents.sparkSession, "language-features")
    with_trigrams(chosen).write.parquet(path)
    # Each fit keeps its own copy in memory, so the sample itself isn't cached.
    sample = documents.sparkSession.read.parquet(path)
    families: dict[str, list[str]] = {}
    for (language,) in sorted(sample.select("lang").distinct().collect()):
        families.setdefault(FAMILY_OF.get(language, language), []).append(language)
    if not families:
        return None

    def labelled(classes: list[list[str]]) -> DataFrame:
        number = F.create_map(*[F.lit(x) for i, members in enumerate(classes) for name in members for x in (name, float(i))])
        return sample.where(F.col("lang").isin([x for members in classes for x in members])).withColumn("label", number[F.col("lang")])

    weights = np.zeros((SIZE + 1, 1))
    if len(families) > 1:
        fitted = LogisticRegression(family="multinomial", maxIter=25, regParam=1e-4).fit(labelled(list(families.values())))
        weights = np.vstack([fitted.coefficientMatrix.toArray().T, fitted.interceptVector.toArray()])
    pairs = {}
    for first, second in (pair for members in families.values() for pair in combinations(members, 2)):
        fitted = LinearSVC(maxIter=25, regParam=1e-4).fit(labelled([[second], [first]]))
        pairs[first, second] = np.append(fitted.coefficients.toArray(), fitted.intercept)
    return LanguageModel(families, weights, pairs)


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds `lang_pred` and `score` to documents."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
    def languages(texts: pa.Array, known: pa.Array) -> pa.Array:
        found, sure = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        rows = np.flatnonzero(known.to_numpy(zero_copy_only=False))
        for start in range(0, len(rows) if shared.value else 0, FEATURE_ROWS):
            part = rows[start : start + FEATURE_ROWS]
            found[part], sure[part] = shared.value.predict(feature_rows(texts.take(pa.array(part))))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sure)], ["lang", "score"])

    with_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guessed = documents.withColumn("_language", languages("text", with_letters))
    return guessed.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = key_remainder("doc_id", 5) == 0
    model = learn(documents.where(~held_out))
    return predict_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
