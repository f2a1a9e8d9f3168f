import numpy as np
import pytest

from ticklake.llm import byte_bpe, token_counts

TEXTS = [None, "", "one line", "two\nlines \n\n\n  and é more\n", "\n\n", "x" * 3000 + "\n" + "word " * 5000, "two\nlines"]


def direct(text, rule):
    """Gives every byte to its section, then every token to one of its bytes' sections."""
    encoder = byte_bpe.codec(byte_bpe.read_ranks(byte_bpe.default_rank_file()))
    lines = (text or "").splitlines(keepends=True) or [""]
    section = [i for i, line in enumerate(lines) for _ in line.encode()]
    counts, at = [0] * len(lines), 0
    for token in np.frombuffer(encoder.encode(text), "<u4"):
        own = section[at : at + encoder.lengths[token]]
        counts[own[0] if rule == "first" else max(sorted(set(own)), key=own.count)] += 1
        at += len(own)
    return counts


@pytest.mark.parametrize("rule", ["first", "most"])
def test_every_token_has_one_section(spark, rule):
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    rows = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    found = [row[0] for row in rows.select(token_counts.section_tokens(rows.text, ranks, rule)).collect()]
    assert found == [direct(text, rule) for text in TEXTS]


def test_borders_inside_a_long_token():
    ends, borders = np.array([2, 9, 10]), np.array([3, 4, 8, 10])
    assert token_counts.attribute(ends, borders, "first").tolist() == [2, 0, 0, 1]
    assert token_counts.attribute(ends, borders, "most").tolist() == [1, 0, 1, 1]


def test_query_rows(spark, tmp_path):
    rows = [(i, text, 3) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in token_counts.document_section_tokens(spark, str(tmp_path)).collect()}
    assert [found[i].section_tokens for i in range(len(TEXTS))] == [direct(text, "first") for text in TEXTS]
    assert all(row.n_tokens == sum(row.section_tokens) and row.n_sections == len(row.section_tokens) for row in found.values())
