"""BPE encoding by an automaton compiled from the merges, and decoding by the labels of its arcs.

The automaton reads tokens. It starts as one state that accepts every sequence
of single bytes. Each merge, in order of rank, then adds one gadget: after its
left part, a copy of the state reached so far takes over, which refuses the
right part, and a new arc for the merged token leads to where the right part
did. In the end the automaton accepts exactly the sequences that merging by
rank can leave, and each string is the label of one accepted path: its tokens.

A state that a gadget adds differs from the one it copies by one refused token,
so a state is one row of a table (copied state, first token made after it,
refused token), and the table grows by the number of merges only.

Texts are cut by the split pattern first, and the special tokens that stand in
a text count as such, as in the vocabulary's own library. Token ids travel as
little-endian unsigned 32-bit integers in one binary value. A null text counts
as empty and gives no ids; null ids decode to an empty text.
"""

from __future__ import annotations

import json
import os
import struct
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from ticklake.llm.byte_bpe import SPLIT_PATTERN, count
from ticklake.llm.texts import read_table, slices

TOKENIZER_FILE = "byte_bpe_50k.json"

# Ids of the split pattern's matches are kept for reuse: the latest, and as many before them, up to so many characters each.
CACHED = 1_000_000

# Arcs once looked up are kept in a transition table of so many at most.
ARCS_HELD = 500_000

START, NOWHERE = 0, -1


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable in Latin-1, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class MergeAutomaton:
    """The automaton of a list of merges, each a pair of earlier tokens; tokens are numbered, single bytes first.

    Merges never make a token twice, and use no token before it is made.
    """

    def __init__(self, labels: list[str], merges: list[tuple[int, int]]):
        self.labels, self.singles = labels, len(labels) - len(merges)
        self.left = [*range(self.singles), *(left for left, _ in merges)]
        # One row a state: the state it copies, the merge that made it, and the token it refuses.
        self.copied, self.since, self.refused = [START], [0], [-1]
        self.reached = [START] * len(labels)
        live = [True] * self.singles
        for token, (left, right) in enumerate(merges, self.singles):
            live.append(live[left] and live[right] and self._add(token, left, right))
        self._number_states()
        self.arcs = {label: token for token, label in enumerate(labels) if live[token]}
        # The longest label by its first two letters.
        self.longest: dict[str, int] = {}
        for label in sorted(self.arcs, key=len):
            self.longest[label[:2]] = len(label)
        self.table: dict[int, int] = {}

    def _add(self, token: int, left: int, right: int) -> bool:
        """Adds a merge's gadget; false if its parts never meet."""
        before, after = self.reached[left], self.reached[right]
        if not self._has_arc(before, right):
            return False
        self.reached[left] = len(self.copied)
        self.reached[token] = after
        self.copied.append(before)
        self.since.append(token)
        self.refused.append(right)
        return True

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether an arc for `token` leaves `state`, while gadgets are still added."""
        while state:
            if token >= self.since[state]:
                # A later merge's arc starts wherever its left part's does.
                token = self.left[token]
            elif token == self.refused[state]:
                return False
            else:
                state = self.copied[state]
        return True

    def _number_states(self) -> None:
        """Renumbers the states so that those copied from one, directly or not, follow it without a gap.

        `refusals` then holds, for each token, the ranges of states that refuse it: first and last state, and the merge since which.
        """
        copies: list[list[int]] = [[] for _ in self.copied]
        for state in range(1, len(self.copied)):
            copies[self.copied[state]].append(state)
        sizes = [1] * len(copies)
        for state in range(len(copies) - 1, 0, -1):
            sizes[self.copied[state]] += sizes[state]
        number = [0] * len(copies)
        for state, below in enumerate(copies):
            following = number[state] + 1
            for copy in below:
                number[copy] = following
                following += sizes[copy]
        ranges: list[list[tuple[int, int, int]]] = [[] for _ in self.labels]
        for state in range(1, len(copies)):
            ranges[self.refused[state]].append((number[state], number[state] + sizes[state] - 1, self.since[state]))
        self.refusals = [tuple(zip(*sorted(found), strict=True)) for found in ranges]
        self.reached = [number[state] for state in self.reached]

    def accepts(self, state: int, token: int) -> bool:
        """Whether an arc for `token` leaves `state`."""
        made = len(self.labels)
        while True:
            if found := self.refusals[token]:
                firsts, lasts, since = found
                at = bisect_right(firsts, state) - 1
                if at >= 0 and state <= lasts[at] and since[at] <= made:
                    return False
            if token < self.singles:
                return True
            # A merge's arc starts wherever its left part's did when the merge was added.
            made, token = token, self.left[token]

    def _step(self, arc: int) -> int:
        """The state behind an arc (state and token in one number), NOWHERE if there is none."""
        if len(self.table) > ARCS_HELD:
            self.table.clear()
        state, token = divmod(arc, len(self.labels))
        self.table[arc] = found = self.reached[token] if self.accepts(state, token) else NOWHERE
        return found

    def path(self, word: str) -> list[int]:
        """The tokens of the one accepted path with the label `word`.

        Longer arcs are tried first. Each beginning of the word is the label of one path only, so a place
        from which no arc led to the end is never tried again.
        """
        arcs, table, width, end = self.arcs, self.table, len(self.labels), len(word)
        at, size, state = 0, min(end, self.longest.get(word[:2], 1)), START
        taken: list[tuple[int, int, int]] = []
        closed = set()
        while at < end:
            while size:
                token = arcs.get(word[at : at + size])
                if token is not None and at + size not in closed:
                    arc = state * width + token
                    following = table.get(arc)
                    if following is None:
                        following = self._step(arc)
                    if following != NOWHERE:
                        break
                size -= 1
            if size:
                taken.append((token, size, state))
                at, state = at + size, following
                size = min(end - at, self.longest.get(word[at : at + 2], 1))
            else:
                closed.add(at)
                _, size, state = taken.pop()
                at -= size
                size -= 1
        return [token for token, _, _ in taken]


class Splitter:
    """Cuts texts like the vocabulary's library, whose Unicode version may differ from that of `regex`.

    Texts with a character that the two class differently are cut by the library, which is slower.
    """

    def __init__(self):
        self.fast = regex.compile(SPLIT_PATTERN).findall
        self.exact = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self.agreed: set[str] = set()

    def _exactly(self, text: str) -> list[str]:
        return [cut for cut, _ in self.exact.pre_tokenize_str(text)]

    def _agree(self, character: str) -> bool:
        probe = f"a{character}1{character}! {character} b"
        return self.fast(probe) == self._exactly(probe)

    def __call__(self, text: str) -> list[str]:
        if not text.isascii():
            new = set(text) - self.agreed
            different = {character for character in new if not self._agree(character)}
            self.agreed |= new - different
            if different:
                return self._exactly(text)
        return self.fast(text)


class Codec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, content: str):
        data = json.loads(content)
        ids, pairs = data["model"]["vocab"], [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in data["model"]["merges"]]
        letters = byte_letters()
        labels = letters + ["".join(pair) for pair in pairs]
        number = {label: token for token, label in enumerate(labels)}
        self.automaton = MergeAutomaton(labels, [(number[left], number[right]) for left, right in pairs])
        self.packed = [struct.pack("<I", ids[label]) for label in labels]
        special = {token["content"]: token["id"] for token in data["added_tokens"]}
        bytes_of = {letter: byte for byte, letter in enumerate(letters)}
        self.labels = {i: bytes(map(bytes_of.__getitem__, label)) for label, i in ids.items()}
        self.labels |= {i: text.encode() for text, i in special.items()}
        self.special = {text: struct.pack("<I", i) for text, i in special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.letters = {byte: letter for byte, letter in enumerate(letters)}
        self.split = Splitter()
        self.seen: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.held = 0

    def _learn(self, cut: str) -> bytes:
        """The packed ids of a match that isn't among the latest."""
        if self.held > CACHED:
            self.before, self.seen, self.held = self.seen, {}, 0
        found = self.before.get(cut)
        if found is None:
            word = cut.encode().decode("latin-1").translate(self.letters)
            found = b"".join(map(self.packed.__getitem__, self.automaton.path(word)))
        self.seen[cut] = found
        self.held += len(cut)
        return found

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, packed."""
        out = []
        for part in self.specials.split(text or "") if self.specials else [text or ""]:
            if part in self.special:
                out.append(self.special[part])
            else:
                out += [self.seen.get(cut) or self._learn(cut) for cut in self.split(part)]
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """The text that packed token ids stand for; bytes that are no text become replacement characters."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(content: str) -> Codec:
    """One codec a worker process and tokenizer file."""
    return Codec(content)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content, about the size of its vocabulary; by default that in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Adds `token_ids`, packed, and `decoded`, the text that they decode to; `tokenizer` is a tokenizer file's content.

    Own columns of these two names are replaced.
    """
    @F.arrow_udf("ids binary, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = codec(tokenizer)
        for batch in batches:
            for part in slices(batch):
                ids = [found.encode(value.as_py()) for value in part]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(map(found.decode, ids), pa.string())], ["ids", "decoded"]
                )

    coded = documents.select(F.struct("*").alias("row"), there_and_back(text).alias("coded"))
    kept = [F.col("row")[name].alias(name) for name in documents.columns if name not in ("token_ids", "decoded")]
    return coded.select(*kept, F.col("coded.ids").alias("token_ids"), F.col("coded.decoded").alias("decoded"))


def document_merge_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(documents, read_tokenizer(tokenizer_file)).select(
        "doc_id",
        count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
