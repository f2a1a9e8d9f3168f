import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def write(spark, folder, rows):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, kind).write.parquet(f"{folder}/documents.parquet")


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    rows = []
    for i in range(90):
        letters, lang = (("aeiou nst", "en"), ("äöüß schk", "de"))[i % 2]
        text = " ".join("".join(rng.choices(letters.replace(" ", ""), k=6)) for _ in range(50))
        rows.append((i, text, lang, "ab"[i % 2], len(text)))
    # An invented address, and copies of the first text.
    rows[4] = (4, f"{rows[4][1]} joe@mail.example", "en", "a", 0)
    rows += [(100, rows[0][1], "en", "b", 1), (101, f"{rows[0][1]} more", "en", None, 1), (102, None, None, None, None), (103, "123", "en", "a", 3), rows[1]]
    write(spark, tmp_path, rows)
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {row.doc_id for row in found}
    assert not ids & {100, 101, 102, 103} and len(ids) > 60
    assert all("@" not in row.text and row.n_tokens == len(row.token_ids) // 4 for row in found)
    assert all(row.text == rows[row.doc_id][1] for row in found if row.doc_id != 4)


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None, "a", 10), (2, "été", None, "b", 3), (3, None, None, "a", None), (4, "123", None, "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(map(tuple, corpus_pipeline.identify_languages(spark, docs, "").collect())) == rows[:2]


def test_own_columns_survive_all_stages(spark, tmp_path):
    rng = random.Random(3)
    kind = "doc_id long, text string, lang string, source string, n_chars long, "
    own = ["sources", "score", "size", "text_id", "label", "_own", "a.b", "n_tokens"]
    rows = [(i, " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(40)), "en", "a", 1, *([f"own {i}"] * len(own))) for i in range(8)]
    docs = spark.createDataFrame(rows, kind + ", ".join(f"`{name}` string" for name in own))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and all(row[name] == f"own {row.doc_id}" for row in found for name in own[:-1])
    assert all(row.n_tokens == len(row.token_ids) // 4 for row in found)


def test_very_long_text(spark, tmp_path):
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(100_000))
    write(spark, tmp_path, [(1, text, "en", "a", len(text)), (2, "a short text", "en", "a", 12)])
    assert text in {row.text for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_texts_pass_to_python_in_small_batches(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 400).alias("text"), F.lit("en").alias("lang"))
    docs = docs.withColumns({"source": F.lit("a"), "n_chars": F.lit(2000).cast("long")}).coalesce(1)
    batch_bytes = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()), "long")
    found = corpus_pipeline.redact_personal_data(spark, docs, "").select(batch_bytes("text").alias("size"))
    assert found.agg(F.max("size")).first()[0] < 3_000_000
