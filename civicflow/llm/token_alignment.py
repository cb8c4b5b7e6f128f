"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens whose bytes, joined, give a space and the text.  Where
tokens of both end at the same byte, the text is cut into groups; the tokens of one group
correspond.  Tokens of different texts are handled together in Arrow columns: joining the bytes
of all tokens gives their ends as running sums, a hash join of the ends finds the cuts, and a
second one links the distinct tokens of each group.  Arrow counts linked pairs batch by batch and
Spark adds the counts up, which makes a translation table between the two vocabularies.

To rate a document's links by that table, a fixed number of the most common pairs is shared with
all workers; links of other pairs are joined by pair.

Defined cases: a text that is null, empty or not reproduced by both tokenizers has no tokens;
special token strings are plain text; repeated rows count as documents of their own; an empty
table gives no rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.byte_pairs import SPLIT
from civicflow.llm.text_hash import text_parts
from civicflow.session import scratch_path
from civicflow.sources.tables import read_table

TOGETHER = 1 << 20      # bytes of text aligned together
SHARED_PAIRS = 1 << 20  # pairs of ids shared with all workers, 16 bytes each

ALIGNED = ("id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a array<int>, b array<int>, n array<long>")
RATED = ("row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "n_best long, count_sum long, rest array<struct<a: int, b: int, n: long>>")


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE tokenizer file; encodes a space and the text."""

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        characters = byte_characters()
        ranks = {bytes(characters[c] for c in token): i for token, i in model["vocab"].items()
                 if all(c in characters for c in token) and not token.startswith("<|")}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        order = [model["vocab"]["".join(m)] for m in merges]
        if order != sorted(order):
            raise ValueError(f"{path}: ids don't follow the order of merges")
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(" " + text), np.int32) for text in texts]


class Pieces:
    """A sentence-piece model, which adds the space itself."""

    def __init__(self, path: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = pa.array([bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i)
                                else piece.replace("▁", " ").encode()
                                for i in range(self.model.vocab_size()) for piece in [self.model.id_to_piece(i)]],
                               pa.binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


@cache
def load(path: str) -> ByteLevel | Pieces:
    return ByteLevel(path) if path.endswith(".json") else Pieces(path)


@cache
def _id_texts(size: int) -> pa.Array:
    """Every id in decimal with each of the marks that may follow it."""
    return pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(size)], pa.string())


def _flat(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *parts])


def _offsets(array: pa.Array) -> np.ndarray:
    return np.frombuffer(array.buffers()[1], np.int32, len(array) + 1)


def _tokens(texts: list[str | None], first: ByteLevel | Pieces, second: ByteLevel | Pieces):
    """For both tokenizers the ids of each text; none where either does not reproduce it."""
    at = [i for i, text in enumerate(texts) if text]
    none = np.empty(0, np.int32)
    ids = [[none] * len(texts), [none] * len(texts)]
    whole = [b" " + texts[i].encode() for i in at]
    encoded = [kind.encode([texts[i] for i in at]) for kind in (first, second)]
    joined = []
    for kind, parts in zip((first, second), encoded):
        taken = kind.tokens.take(pa.array(_flat(parts)))
        ends = _offsets(taken)[np.append(0, np.cumsum([len(p) for p in parts], dtype=np.int64))]
        data = memoryview(taken.buffers()[2] or b"").cast("B")
        joined.append([data[low:high] for low, high in zip(ends, ends[1:])])
    for i, text, x, y, a, b in zip(at, whole, *joined, *encoded):
        if x == text and y == text:
            ids[0][i], ids[1][i] = a, b
    return ids


def align(texts: list[str | None], first: ByteLevel | Pieces, second: ByteLevel | Pieces) -> pa.Table:
    """Align the tokens of each text (columns of ``ALIGNED`` but the id).

    ``a``, ``b`` and ``n`` list the distinct pairs of linked ids and how often each is linked.
    """
    per_text = _tokens(texts, first, second)
    counts = [np.array([len(x) for x in ids], np.int64) for ids in per_text]
    a_ids, b_ids = map(_flat, per_text)
    parent = np.repeat(np.arange(len(texts)), counts[0])
    # Both tokenizers' tokens have the same bytes, so ends in all texts laid end to end are comparable.
    ends = [_offsets(kind.tokens.take(pa.array(x)))[1:] for kind, x in ((first, a_ids), (second, b_ids))]
    cuts = pa.table({"end": ends[0], "a": np.arange(len(a_ids))}).join(
        pa.table({"end": ends[1], "b": np.arange(len(b_ids))}), "end", join_type="inner", use_threads=False)
    a_last, b_last = (np.sort(cuts[c].to_numpy()) for c in "ab")
    a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    group = np.arange(len(a_last))
    group_text = parent[a_last]
    n_groups = np.bincount(group_text, minlength=len(texts))

    # Groups of one token each are links as they are; in others every distinct id meets every other.
    single = (a_size == 1) & (b_size == 1)
    sides = []
    for name, ids, size in (("a", a_ids, a_size), ("b", b_ids, b_size)):
        many = np.repeat(~single, size)
        sides.append(pa.table({"group": np.repeat(group, size)[many], name: ids[many]})
                     .group_by(["group", name], use_threads=False).aggregate([([], "count_all")])
                     .rename_columns(["group", name, f"n_{name}"]))
    met = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
    links = pa.table({
        "text": np.concatenate([group_text[single], group_text[met["group"].to_numpy()]]),
        "a": np.concatenate([a_ids[a_last[single]], met["a"].to_numpy()]),
        "b": np.concatenate([b_ids[b_last[single]], met["b"].to_numpy()]),
        "n": np.concatenate([np.ones(single.sum(), np.int64), met["n_a"].to_numpy() * met["n_b"].to_numpy()])})
    links = links.group_by(["text", "a", "b"], use_threads=False).aggregate([("n", "sum")])
    order = np.argsort(links["text"].to_numpy(), kind="stable")
    links = links.take(pa.array(order)).combine_chunks()
    first_link = np.searchsorted(links["text"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
    lists = {name: pa.ListArray.from_arrays(pa.array(first_link), pa.array(links[column].to_numpy()))
             for name, column in (("a", "a"), ("b", "b"), ("n", "n_sum"))}
    return pa.table({
        "n_a": np.where(n_groups > 0, counts[0], 0), "n_b": np.where(n_groups > 0, counts[1], 0), "n_groups": n_groups,
        "n_links": np.bincount(group_text, a_size * b_size, len(texts)).astype(np.int64),
        "groups_sha256": _group_digests(a_ids, b_ids, a_last, b_last, n_groups, counts), **lists})


def _group_digests(a_ids, b_ids, a_last, b_last, n_groups, counts) -> list[str]:
    """SHA-256 of each text's groups written as ``a,a|b;a|b,b``; '' without groups."""
    size = int(max(a_ids.max(initial=0), b_ids.max(initial=0))) + 1
    out = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    a_mark, b_mark = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_mark[a_last], b_mark[b_last] = 1, 2
    b_mark[b_last[np.cumsum(n_groups)[n_groups > 0] - 1]] = 3
    # A group's tokens follow those of both kinds in earlier groups, first kind first.
    out[np.arange(len(a_ids)) + np.repeat(b_last + 1 - b_size, a_size)] = a_ids + size * a_mark
    out[np.arange(len(b_ids)) + np.repeat(a_last + 1, b_size)] = b_ids + size * b_mark
    written = _id_texts(size).take(pa.array(out))
    ends = _offsets(written)[np.append(0, np.cumsum(counts[0] + counts[1]))]
    data = memoryview(written.buffers()[2] or b"")
    return [sha256(data[low:high]).hexdigest() if high > low else "" for low, high in zip(ends, ends[1:])]


def aligned_texts(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every text's tokens by the tokenizer files ``first`` and ``second`` (columns of ``ALIGNED``)."""
    schema = pa.schema([("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                        ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.list_(pa.int32())),
                        ("b", pa.list_(pa.int32())), ("n", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = load(first), load(second)
        for batch in batches:
            for part in text_parts(batch, 1, TOGETHER):
                found = align(part.column(1).to_pylist(), *kinds)
                yield from pa.table([part.column(0), *found.columns], schema=schema).combine_chunks().to_batches()

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, n, best)``: how many texts link two ids, and whether no other partner of ``a`` has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"a": batch.column(0).flatten(), "b": batch.column(1).flatten()})
            yield from pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]) \
                .rename_columns(["a", "b", "n"]).to_batches()

    counts = aligned.select("a", "b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    path = scratch_path(aligned.sparkSession, "pair-counts")
    counts.write.parquet(path)
    counts = aligned.sparkSession.read.parquet(path)
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # at most one row for each id of the vocabulary
    return counts.join(F.broadcast(most), "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _commonest(counts: DataFrame) -> Column:
    """A condition that holds for the most common pairs, ``SHARED_PAIRS`` at most."""
    step = F.floor(F.log2("n") * 8)
    left = SHARED_PAIRS
    for found in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= found["count"]
        if left < 0:
            return step > found["step"]
    return F.lit(True)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` texts with ``n_best``, their links whose pair is the best for its first id, and
    ``count_sum``, the sum of the pairs' counts over all links."""
    spark = aligned.sparkSession
    path, rated_path = scratch_path(spark, "aligned"), scratch_path(spark, "rated")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = pair_counts(aligned)
    common = _commonest(counts)
    table = counts.where(common).select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "n", "best") \
        .toArrow().sort_by("pair")
    # The sign says whether a pair is the best.
    signed = np.where(table["best"].to_numpy(), 1, -1) * table["n"].to_numpy()
    shared = spark.sparkContext.broadcast((table["pair"].to_numpy(), signed))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, numbers = shared.value
        for batch in batches:
            links = pa.table({c: batch.column(c).flatten() for c in "abn"})
            a, b, n = (links[c].to_numpy() for c in "abn")
            wanted = (a.astype(np.int64) << 32) + b
            at = np.minimum(np.searchsorted(pairs, wanted), max(len(pairs) - 1, 0))
            known = pairs[at] == wanted if len(pairs) else np.zeros(len(a), bool)
            number = np.where(known, numbers[at] if len(pairs) else 0, 0)
            ends = np.append(0, np.diff(batch.column("a").offsets.to_numpy()).cumsum())
            sums = lambda values: np.diff(np.append(0, values.cumsum())[ends])
            rest = pa.StructArray.from_arrays([links[c].combine_chunks().filter(pa.array(~known)) for c in "abn"], ["a", "b", "n"])
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, (~known).cumsum())[ends], pa.int32()), rest)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")),
                 pa.array(sums(n * (number > 0))), pa.array(sums(n * np.abs(number))), rest],
                names=["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum", "rest"])

    aligned.mapInArrow(rate, RATED).write.parquet(rated_path)
    shared.destroy()
    rated = spark.read.parquet(rated_path)
    rest = rated.select("row", F.inline("rest")).withColumnRenamed("n", "times").join(counts.where(~common), ["a", "b"]) \
        .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                            F.sum(F.col("times") * F.col("n")).alias("more"))
    return rated.drop("rest").join(rest, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer over all documents, and rate each document's links."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = aligned_texts(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
    return rate_links(aligned).withColumnRenamed("id", "doc_id")
