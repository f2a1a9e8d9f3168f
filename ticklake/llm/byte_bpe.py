"""Byte-level BPE: texts to token ids under a public rank file, and token ids back to bytes.

The rank file (one base64 token and its rank a line) becomes a sentencepiece
BPE model: each byte is written as one letter, each token is a piece scored by
its negative rank, and normalisation leaves every text as it is. A text is cut
by the vocabulary's split pattern and each cut is encoded by itself, so the ids
equal those of the vocabulary's own encoder without special tokens.

Token ids travel as little-endian unsigned 32-bit integers in one binary value.
A null text counts as empty and gives no ids; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.texts import read_table, slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BYTE_LETTERS = [chr(256 + byte) for byte in range(256)]

# Ids of the split pattern's matches are kept for reuse, up to so many characters of them.
CACHED = 500_000

# Field numbers and enum values of sentencepiece's model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
NORMAL, UNKNOWN = 1, 2
BPE = 2


def read_ranks(path: str) -> bytes:
    """The rank file's content; its size is that of the vocabulary, about a megabyte."""
    with open(path, "rb") as file:
        return file.read()


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def parse_ranks(content: bytes) -> list[bytes]:
    """Tokens in order of rank; ranks must run from 0 without gaps."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _letters(data: bytes) -> str:
    return "".join(map(BYTE_LETTERS.__getitem__, data))


def model_file(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the tokens' ranks."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _block(PIECES, _block(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    pieces = [piece(_letters(token), -rank, NORMAL) for rank, token in enumerate(tokens)]
    unknown = piece("<unk>", 0, UNKNOWN)
    trainer = _number(3, BPE) + _number(4, len(tokens) + 1)
    as_is = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join([*pieces, unknown, _block(TRAINER, trainer), _block(NORMALIZER, as_is)])


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_file(parse_ranks(ranks)))
        letters = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}
        self.tokens = [bytes(letters[x] for x in processor.id_to_piece(i)) for i in range(processor.get_piece_size() - 1)]
        self.lengths = np.array([len(token) for token in self.tokens], np.int64)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.processor, self.whole = processor, {token: rank for rank, token in enumerate(self.tokens)}
        self.seen: dict[str, bytes] = {}
        self.held = 0

    def _learn(self, cuts: list[str]) -> None:
        """Adds the packed ids of new matches; one that is a token as it stands isn't merged."""
        data = [cut.encode() for cut in cuts]
        merged = self.processor.encode([_letters(x) for x in data], num_threads=1)
        for cut, piece, ids in zip(cuts, data, merged, strict=True):
            self.seen[cut] = struct.pack("<I", self.whole[piece]) if piece in self.whole else struct.pack(f"<{len(ids)}I", *ids)
        self.held += sum(map(len, cuts))

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, packed."""
        if self.held > CACHED:
            self.seen, self.held = {}, 0
        cuts = self.split(text or "")
        if new := list(set(cuts).difference(self.seen)):
            self._learn(new)
        return b"".join(map(self.seen.__getitem__, cuts))

    def forget(self) -> None:
        """Frees the kept ids, so that a worker that goes on to other work doesn't hold them."""
        self.seen, self.held = {}, 0

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> ByteBpe:
    """One codec a worker process and rank file."""
    return ByteBpe(ranks)


def encode(text: Column, ranks: bytes) -> Column:
    """Packed token ids of a text column; `ranks` is the content of a rank file."""
    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        return pa.array((codec(ranks).encode(value.as_py()) for value in texts), pa.binary())

    return token_ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """Bytes of a column of packed token ids."""
    @F.arrow_udf("binary")
    def data(packed: pa.Array) -> pa.Array:
        return pa.array((codec(ranks).decode(value.as_py()) for value in packed), pa.binary())

    return data(ids)


def encode_and_decode(text: Column, ranks: bytes) -> Column:
    """A struct of a text column's packed token `ids` and of the bytes they decode to, `decoded`.

    Where both are needed this encodes each text once; `decode(encode(text))` beside `encode(text)` would do so twice.
    """
    @F.arrow_udf("ids binary, decoded binary")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = codec(ranks)
        for batch in batches:
            for part in slices(batch):
                ids = [found.encode(value.as_py()) for value in part]
                columns = [pa.array(ids, pa.binary()), pa.array(map(found.decode, ids), pa.binary())]
                yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])
        found.forget()

    return there_and_back(text)


def count(ids: Column) -> Column:
    """Number of token ids in a packed value."""
    return (F.octet_length(ids) / 4).cast("long")


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = read_ranks(rank_file or default_rank_file())
    coded = read_table(spark, folder, "documents").select("doc_id", encode_and_decode(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id",
        count(F.col("coded.ids")).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
