"""Scoring texts with a bigram language model, as a weighted backoff automaton.

The automaton has a root state and a state for each word that has been seen.  From a
word's state, a bigram seen in training is an arc; any other word first follows the
failure arc to the root.  Reading a text from left to right carries the state along and
adds up the log10 weights of the arcs taken.  With ``mix`` the share of the bigram level,

    p(word | state) = (1 - unseen) * (mix * c(state, word) / c(state) + (1 - mix) * c(word) / N)

for known words and ``unseen`` (the share of words seen once) for all unknown ones, so the
probabilities out of each state sum to one.  ``mix`` is the value under which the training
words, each left out of the counts in turn, are most likely.

The whole model never exists in one place.  Documents are dealt to blocks of bounded size.
Each block sends the hashes of its distinct words and bigrams, with their training counts,
to the tasks that add counts up, and gets back the corpus counts of just these: the part of
the automaton that its texts can reach.  What is gathered grows with the corpus.

Defined cases: null and empty texts are their end token alone; documents with a null id are
held out; without training documents every word is unknown; repeated rows count and are
scored as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.text_hash import NOT_SPACE, as_bytes, chain, text_words
from civicflow.session import checkpoint_root
from civicflow.sources.tables import read_table

BLOCK_BYTES = 16_000_000  # text in a block of documents
MIXES = np.array([0.01, 0.03, 0.08, 0.15, 0.25, 0.4, 0.6, 0.8])
END = np.uint64(0x5DEECE66D1234567)  # ends a text, and is the state in which the next begins

GRAMS = "block int, bucket int, words binary, word_counts binary, pairs binary, pair_counts binary"
COUNTS = "block int, bucket int, word_counts binary, pair_counts binary, tokens long, known long, once long"
SCORES = ("id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, scores array<double>, left_out array<double>")


def _small(counts: np.ndarray) -> bytes:
    """Counts in the narrowest of 1, 2, 4 or 8 bytes each; their number tells which."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _wide(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // n if n else 1}").astype(np.int64)


class Block:
    """The words of a block's texts as positions in its sorted distinct words and bigrams."""

    def __init__(self, texts: list[bytes | None], train: np.ndarray):
        words = [np.append(text_words(t, NOT_SPACE), END) for t in texts]
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        tokens = np.concatenate(words) if words else np.empty(0, np.uint64)
        before = np.append(END, tokens[:-1])[:len(tokens)]
        self.words, self.word_at = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair_at = np.unique(chain(before, tokens), return_inverse=True)
        self.trains = np.repeat(train, self.lengths)

    def parts(self, keys: np.ndarray, buckets: int) -> list[np.ndarray]:
        """Positions of the keys of each bucket, in key order."""
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))


def _merge(parts: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Total count of each key over all parts, aligned with each part; and the distinct keys' totals."""
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.zeros(len(keys), dtype=np.int64)
    np.add.at(totals, at, np.concatenate(counts))
    return np.split(totals[at], np.cumsum([len(p) for p in parts])[:-1]), totals


def score_block(block: Block, word_counts: np.ndarray, pair_counts: np.ndarray,
                tokens: int, known: int, once: int) -> dict[str, np.ndarray]:
    """Per text sums over its words, in one pass over the states that they lead through."""
    starts = np.cumsum(block.lengths) - block.lengths
    add = lambda values: np.add.reduceat(values, starts) if len(starts) else values
    c = word_counts[block.word_at]
    pair = pair_counts[block.pair_at]
    state = np.append(0, c[:-1])[:len(c)]
    state[starts] = word_counts[np.searchsorted(block.words, END)]  # every text begins after an end
    seen = c > 0
    unseen = (once + 1) / (tokens + 2)
    weight = lambda mix, pair, state, c, n: np.log10(
        np.where(state > 0, mix * pair / np.maximum(state, 1) + (1 - mix) * c / max(n, 1), c / max(n, 1)))
    scores, left_out = [], []
    fits = seen & block.trains & (c > 1)
    p, s, w = pair[seen], state[seen], c[seen]
    lp, ls, lw = pair[fits] - 1, state[fits] - 1, c[fits] - 1
    at, out = np.zeros(len(c)), np.zeros(len(c))
    for mix in MIXES:
        at[:] = np.log10(unseen)
        at[seen] = weight(mix, p, s, w, tokens) + np.log10(1 - unseen)
        scores.append(add(at))
        out[fits] = weight(mix, lp, ls, lw, tokens - 1)
        left_out.append(add(out))
    base = np.log10((c + 0.1) / (tokens + 0.1 * (known + 1)))
    return {"n_known": add(seen.astype(np.int64)), "base_score": add(base),
            "scores": np.stack(scores, axis=1), "left_out": np.stack(left_out, axis=1)}


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Learns from the rows that aren't held out and scores all of them.  ``base_score`` is the
    smoothed unigram model's.
    """
    checkpoint_root(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(docs[text_col]))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    dealt = docs.select(docs[id_col].cast("long").alias("id"), held_out.alias("held_out"),
                        docs[text_col].alias("text")) \
        .withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")) \
        .repartition(blocks, "block")

    def read_block(table: pa.Table) -> Block:
        train = ~np.array(table["held_out"].to_pylist(), dtype=bool)
        return Block(as_bytes(table["text"]), train)

    def gather(table: pa.Table) -> pa.Table:
        number, block = table["block"][0].as_py(), read_block(table)
        word_counts = np.bincount(block.word_at[block.trains], minlength=len(block.words))
        pair_counts = np.bincount(block.pair_at[block.trains], minlength=len(block.pairs))
        rows = [{"block": number, "bucket": bucket, "words": block.words[w].tobytes(), "word_counts": _small(word_counts[w]),
                 "pairs": block.pairs[p].tobytes(), "pair_counts": _small(pair_counts[p])}
                for bucket, (w, p) in enumerate(zip(block.parts(block.words, blocks), block.parts(block.pairs, blocks)))]
        return pa.Table.from_pylist(rows, schema=pa.schema([
            ("block", pa.int32()), ("bucket", pa.int32()), *[(c, pa.binary()) for c in
                                                             ("words", "word_counts", "pairs", "pair_counts")]]))

    def count(table: pa.Table) -> pa.Table:
        totals = {}
        for keys, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
            parts = [np.frombuffer(k.as_py(), np.uint64) for k in table[keys]]
            totals[counts] = _merge(parts, [_wide(c.as_py(), len(k)) for c, k in zip(table[counts], parts)])
        words = totals["word_counts"][1]
        n = len(table)
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         **{c: pa.array([_small(t) for t in totals[c][0]], pa.binary()) for c in totals},
                         "tokens": [int(words.sum())] * n, "known": [int((words > 0).sum())] * n,
                         "once": [int((words == 1).sum())] * n})

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        schema = pa.schema([("id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                            ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()),
                            ("scores", pa.list_(pa.float64())), ("left_out", pa.list_(pa.float64()))])
        if not len(texts):
            return schema.empty_table()
        block = read_block(texts)
        counts = counts.sort_by("bucket")
        tokens, known, once = (sum(counts[c].to_pylist()) for c in ("tokens", "known", "once"))
        found = []
        for keys, column in ((block.words, "word_counts"), (block.pairs, "pair_counts")):
            total = np.zeros(len(keys), dtype=np.int64)
            for at, data in zip(block.parts(keys, blocks), counts[column]):
                total[at] = _wide(data.as_py(), len(at))
            found.append(total)
        sums = score_block(block, *found, tokens, known, once)
        return pa.table([texts["id"], texts["held_out"], pa.array(block.lengths), pa.array(sums["n_known"]),
                         pa.array([tokens] * len(texts), pa.int64()), pa.array(sums["base_score"]),
                         pa.array(sums["scores"].tolist(), pa.list_(pa.float64())),
                         pa.array(sums["left_out"].tolist(), pa.list_(pa.float64()))], schema=schema)

    counts = dealt.groupBy("block").applyInArrow(gather, GRAMS).groupBy("bucket").applyInArrow(count, COUNTS)
    scored = dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, SCORES).checkpoint()
    fit = scored.agg(*[F.sum(F.col("left_out")[i]) for i in range(len(MIXES))]).first()
    best = int(np.argmax([x if x is not None else 0.0 for x in fit]))
    return scored.select("id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
                         F.col("scores")[best].alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them, beside a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 10, F.lit(0)) == 0
    return score_texts(docs, held_out).withColumnRenamed("id", "doc_id")
