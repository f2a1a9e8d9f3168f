import base64
import hashlib

import pytest

from ticklake.llm import fingerprints as fp


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_paragraphs_add_up_in_any_order():
    a, b, c = words(0, 30), words(50, 3), "x x x x x x x x"
    whole = fp.fingerprint("\n".join([a, b, c]))
    assert whole == fp.fingerprint("\n".join([c, a, b])) == fp.add(*map(fp.fingerprint, (b, c, a)))
    assert fp.remove(whole, fp.fingerprint(b)) == fp.fingerprint(f"{a}\n{c}")
    assert whole != fp.fingerprint("\n".join([a, b, b]))


def test_likeness_follows_the_shared_part():
    text = words(0, 2000)
    for share in (0.0, 0.25, 0.5, 0.9):
        other = words(0, int(2000 * share)) + " " + words(5000, 2000 - int(2000 * share))
        assert fp.likeness(fp.fingerprint(text), fp.fingerprint(other)) == pytest.approx(share, abs=0.25)
    assert fp.likeness(fp.fingerprint(None), fp.fingerprint("")) == 1
    assert fp.likeness(fp.fingerprint(text), fp.fingerprint("")) == 0


def test_many_equal_lines():
    many = fp.fingerprint("\n".join(["word"] * 70_000))
    assert fp.likeness(many, fp.fingerprint("\n".join(["word"] * 69_999))) == pytest.approx(1)
    assert fp.likeness(many, fp.fingerprint("\n".join(["word"] * 35_000))) == pytest.approx(0.8, abs=0.001)


@pytest.mark.parametrize("count", [0, 1, 2, 57])
def test_query_rows(spark, tmp_path, count):
    texts = [None, "", "é" * 3, words(0, 5000), "a b\nc", "a b\nc"]
    rows = [(7 * i % 101, f"{texts[i % 6]} {i}" if i > 5 else texts[i], 0) for i in range(count)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in fp.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == count
    ordered = sorted(rows, reverse=True)
    for (doc_id, text, _), (_, following, _) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        changed = text[: len(text) - half] + (following or "")[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert base64.b64decode(row.fingerprint) == fp.fingerprint(text)
        assert base64.b64decode(row.edited_fingerprint) == fp.fingerprint(changed)
        assert row.near_next == fp.likeness(fp.fingerprint(text), fp.fingerprint(following))


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(i, str(i)) for i in (None, None, 5, 5, 1, 9)], "doc_id long, text string")
    found = fp.with_next(rows, 3).mapInArrow(fp.compare_neighbours, fp.from_arrow_schema(fp.SCHEMA)).collect()
    assert sorted(str(row.doc_id) for row in found) == ["1", "5", "5", "9", "None", "None"]
