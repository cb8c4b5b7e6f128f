"""Exact byte-level BPE encoding and decoding of whole texts, in time linear in their length.

A text is split by the vocabulary's pattern and each piece is encoded by itself.  An automaton
over the vocabulary finds the longest token at every byte.  The encoder takes longest matches
from left to right, and goes back to a shorter one where two neighbours could not have come out
of the merges side by side.  Which neighbours can is remembered, and so are the pieces met before.

Defined cases: a null or empty text has no tokens; special token strings are plain text; texts of
any length are encoded whole; repeated rows repeat.  Characters are letters or numbers as the
``regex`` library knows them.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KNOWN_PIECES = 1 << 18  # encoded pieces remembered by one worker
KNOWN_LENGTH = 256      # a part of a text with longer ones is encoded without that memory
KNOWN_NEIGHBOURS = 1 << 19
STRETCH = 1 << 18       # characters split at a time
NEVER = 1 << 62

# A white space after anything else always begins a piece.
_BREAK = regex.compile(r"\S(?=\s)")


class BytePairs:
    """A vocabulary of byte strings, each with its rank, which is also its id."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.split = regex.compile(split)
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        # One Latin-1 character stands for each byte, as the automaton holds strings.
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.sizes = [len(token) for token in self.tokens]
        self.vocabulary = pa.array(self.tokens, pa.binary())
        # The longest other token that each token begins with.
        self.shorter = [next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
                        for token in self.tokens]
        self.halves = cache(self._halves)
        self.encode_known = lru_cache(KNOWN_PIECES)(self.encode_piece)
        self.neighbours: dict[int, bool] = {}  # whether two tokens, first * vocabulary + second, can stand together

    def _halves(self, data: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes the token ``data``."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], NEVER))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again.

        Goes back through the merges on both sides of the border, latest first.  The parts that
        touched there must never have been due to merge with each other before one of them was
        merged with its other neighbour; of equal pairs the left one merges first.
        """
        x, y = self.tokens[left], self.tokens[right]
        x_until = y_until = NEVER
        while True:
            rank = self.ranks.get(x + y, NEVER)
            if rank < x_until and rank <= y_until and rank < NEVER:
                return False
            x_since = self.ranks[x] if len(x) > 1 else -1
            y_since = self.ranks[y] if len(y) > 1 else -1
            if x_since > y_since:
                x, x_until = self.halves(x)[1], x_since
            elif y_since >= 0:
                y, y_until = self.halves(y)[0], y_since
            else:
                return True

    def encode_piece(self, piece: str) -> bytes:
        """The ids of a piece, as 32-bit numbers."""
        data = piece.encode()
        if data in self.ranks:
            return array("i", (self.ranks[data],)).tobytes()
        sizes, shorter, neighbours, many = self.sizes, self.shorter, self.neighbours, len(self.tokens)
        if len(neighbours) > KNOWN_NEIGHBOURS:
            neighbours.clear()
        size = len(data)
        longest = [0] * size
        for last, token in self.automaton.iter(data.decode("latin-1")):
            longest[last + 1 - sizes[token]] = token  # longer matches end later
        failed = set()  # ends of beginnings that can't be continued
        out: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            while token is not None:
                end = at + sizes[token]
                if end not in failed:
                    if not out:
                        break
                    pair = out[-1] * many + token
                    fits = neighbours.get(pair)
                    if fits is None:
                        fits = neighbours[pair] = self.adjacent(out[-1], token)
                    if fits:
                        break
                token = shorter[token]
            if token is None:
                failed.add(at)
                last = out.pop()
                at -= sizes[last]
                token = shorter[last]
            else:
                out.append(token)
                at = end
                token = longest[at] if at < size else None
        return array("i", out).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        out = []
        for part in stretches(text):
            pieces = self.split.findall(part)
            encode = self.encode_known if max(map(len, pieces)) <= KNOWN_LENGTH else self.encode_piece
            out.append(b"".join(map(encode, pieces)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids."""
        taken = self.vocabulary.take(ids.flatten())
        ends = np.append(0, pc.fill_null(pc.list_value_length(ids), 0).to_numpy().cumsum())
        at = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1)[ends]
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at), taken.buffers()[2]])


def stretches(text: str) -> Iterator[str]:
    """``text`` in parts of about ``STRETCH`` characters that can be split by themselves."""
    at = 0
    while at < len(text):
        cut = _BREAK.search(text, at + STRETCH)
        end = cut.end() if cut else len(text)
        yield text[at:end]
        at = end


@cache
def load(path: str) -> BytePairs:
    """Read a file of base64 tokens and ranks; workers keep it."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def token_ids(text: Column, ranks: str) -> Column:
    """The ids of each text, by the vocabulary in the file ``ranks``."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = load(ranks)
        ids = [pairs.encode(t.as_py() or "") for t in texts]
        ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode(text)


def token_bytes(ids: Column, ranks: str) -> Column:
    """The bytes that each list of ids stands for."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return load(ranks).decode(lists)

    return decode(ids)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the count and digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, sf_dir, "documents")
    encoded = docs.select("doc_id", token_ids(docs["text"], ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(token_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"))
