import base64
import hashlib
import os
import struct

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticklake.llm import byte_bpe

# Texts made up for the test.
TEXTS = [
    None, "", " ", "a", "  two  blanks ", "it's 12 o'clock\n\n\tÉté — 42%", "x" * 5000, " " * 3000, "word " * 4000,
    "日本語のテキスト 😀😀", "tab\there\r\n  end    x", "<|endoftext|>", "a\x00b", "tie tie tie",
]


def library_encoder():
    with open(byte_bpe.default_rank_file(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


LIBRARY = library_encoder()
CODEC = byte_bpe.codec(byte_bpe.read_ranks(byte_bpe.default_rank_file()))


def packed(text):
    ids = LIBRARY.encode_ordinary(text or "")
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\t'st1é"), max_size=60))
def test_ids_equal_the_library(text):
    assert CODEC.encode(text) == packed(text)
    assert CODEC.decode(packed(text)) == text.encode()


def test_queries_rows(spark, tmp_path):
    rows = [(i, text, "x") for i, text in enumerate([*TEXTS, TEXTS[5]])]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in byte_bpe.document_tokens(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        ids = packed(text)
        expected = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(found[i])[1:] == expected


def test_empty_table(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    empty = spark.createDataFrame([], "text string")
    assert empty.select(byte_bpe.decode(byte_bpe.encode(F.col("text"), ranks), ranks)).collect() == []
