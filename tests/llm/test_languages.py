import random

import numpy as np
import pytest

from ticklake.llm import languages

# Invented syllables stand in for four languages.
SYLLABLES = {
    "en": ["the", "ing", "ough", "th"], "de": ["sch", "ung", "ein", "keit"], "fr": ["eau", "que", "elle", "oux"], "es": ["cion", "ado", "lla", "ñe"]
}


def text(language, rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)).capitalize()


def write(spark, folder, rows):
    kind = "doc_id long, text string, lang string, score string"
    spark.createDataFrame(rows, kind).coalesce(2).write.parquet(f"{folder}/documents.parquet")


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, text(language, rng), language, "x") for i, language in enumerate(list(SYLLABLES) * 40)]
    odd = [(1000, None, "en", None), (1001, "", "de", None), (1002, "12 + 3!", None, None), (1003, text("fr", rng, 20_000), None, None), rows[0]]
    write(spark, tmp_path, rows + odd)
    found = languages.document_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {row.doc_id: row for row in found}
    held = [(by_id[i].lang_pred, language) for i, _, language, _ in rows if by_id[i].held_out]
    assert np.mean([a == b for a, b in held]) > 0.95 and len(held) > 15
    assert [by_id[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "fr"]
    assert all(0 <= row.score <= 1 for row in found)


@pytest.mark.parametrize("rows", [[], [(1, "Some text", None, None)], [(1, "Some text", "xx", None)]])
def test_little_to_learn_from(spark, tmp_path, rows):
    write(spark, tmp_path, rows)
    found = languages.document_languages(spark, str(tmp_path)).collect()
    assert [row.lang_pred for row in found] == [row[2] or "und" for row in rows]
