import hashlib
import os
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ticklake.llm import merge_automaton, texts
from ticklake.llm.merge_automaton import MergeAutomaton

# Texts made up for the test.
TEXTS = [
    None, "", " ", "a", "  two  blanks ", "it's 12 o'clock\n\n\tÉté — 42%", "x" * 5000, " " * 3000, "word " * 4000,
    "日本語のテキスト 😀😀", "tab\there\r\n  end    x", "<|endoftext|>", "one<|endoftext|><|endoftext|> two", "a\x00b",
    "letters newer than some Unicode tables: a꟏1 ࢏", "tie tie tie", "tie tie tie",
]

CODEC = merge_automaton.codec(merge_automaton.read_tokenizer())
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], merge_automaton.TOKENIZER_FILE))


def packed(text):
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def merged_by_rank(word, labels, merges):
    """Merges the pair of lowest rank, leftmost first, until none is left."""
    rank = {pair: at for at, pair in enumerate(merges)}
    tokens = [labels.index(letter) for letter in word]
    while found := [(rank[pair], at) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in rank]:
        merge, at = min(found)
        tokens[at : at + 2] = [len(labels) - len(merges) + merge]
    return tokens


@settings(max_examples=400, deadline=None)
@given(st.data())
def test_paths_equal_merging_by_rank(data):
    labels, merges = list("abc"), []
    for _ in range(data.draw(st.integers(0, 12))):
        pair = data.draw(st.tuples(*[st.integers(0, len(labels) - 1)] * 2))
        if (label := labels[pair[0]] + labels[pair[1]]) not in labels:
            merges.append(pair)
            labels.append(label)
    automaton = MergeAutomaton(labels, merges)
    for word in data.draw(st.lists(st.text("abc", min_size=1, max_size=14), min_size=5, max_size=5)):
        assert automaton.path(word) == merged_by_rank(word, labels, merges)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\t'st1é-="), max_size=60))
def test_ids_equal_the_library(text):
    assert CODEC.encode(text) == packed(text)
    assert CODEC.decode(packed(text)) == text


def test_ids_that_are_no_text_decode_like_the_library():
    ids = [LIBRARY.token_to_id("Ã"), LIBRARY.token_to_id("a"), 50256]
    assert CODEC.decode(struct.pack("<3I", *ids)) == LIBRARY.decode(ids, skip_special_tokens=False)
    assert CODEC.decode(None) == ""


def test_query_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(texts, "BATCH_BYTES", 5000)
    rows = [(i, text, "own") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, coded string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in merge_automaton.document_merge_tokens(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        ids = packed(text)
        expected = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(found[i])[1:] == expected


def test_own_columns_and_empty_tables(spark):
    kind = "text string, row string, coded string, `a.b` string, token_ids string"
    docs = spark.createDataFrame([("a b", "r", "c", "d", "own")], kind)
    tokenizer = merge_automaton.read_tokenizer()
    assert merge_automaton.encode_texts(docs, tokenizer).first().asDict() == {
        "text": "a b", "row": "r", "coded": "c", "a.b": "d", "token_ids": packed("a b"), "decoded": "a b"
    }
    assert merge_automaton.encode_texts(docs.limit(0), tokenizer).collect() == []
