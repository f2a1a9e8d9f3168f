import random

import pytest

from ticklake.llm import toxicity


def write(spark, folder, texts, labels):
    rows = [(i, text, "x", 0.5) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, features string, score double").coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    # Invented words; "grumf" and "blarg" play the insults.
    texts, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["grumf", "Blarg!", "blargish,"])
        texts.append(" ".join(words))
        labels.append((i, 1, int(i % 4 == 0)))
    texts += [None, "", "grumf " * 20_000, texts[0]]
    write(spark, tmp_path, texts, [*labels, labels[0], (None, 1, 1), (1, None, None), (99_999, 1, 1)])
    found = {row.doc_id: row for row in toxicity.document_toxicity(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts) and all(0 <= row.score <= 1 for row in found.values())
    held = [found[i].predicted == toxic for i, _, toxic in labels if found[i].held_out]
    assert len(held) > 60 and sum(held) / len(held) > 0.95
    assert [found[i].predicted for i in range(400, 404)] == [0, 0, 1, 1]


def test_few_toxic_labels_are_learnt_from(spark):
    rng = random.Random(6)
    # Invented words; "grumf" plays the insult.
    texts = [" ".join("".join(rng.choices("aeioulnrst", k=6)) for _ in range(30)) + " grumf" * (i < 15) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(150) if not 10 <= i < 15], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, labels).collect()}
    assert min(scores[i] for i in range(15)) > 0.3 > max(scores[i] for i in range(15, 200))


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(0, 1, 1), (1, 1, 1), (3, 1, 1)], 1.0)])
def test_without_labels_of_both_kinds(spark, tmp_path, labels, score):
    write(spark, tmp_path, ["some text", None], labels)
    assert [row.score for row in toxicity.document_toxicity(spark, str(tmp_path)).collect()] == [score, score]


def test_extra_columns_stay(spark):
    rows = spark.createDataFrame([(1, "text", "kept")], "doc_id long, text string, features string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(rows, labels).collect() == [(1, "text", "kept", 0.0)]
