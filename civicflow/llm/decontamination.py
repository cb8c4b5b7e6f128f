"""Finding benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every run of ten words of a benchmark item is a pattern (a shorter item is one pattern).
The search looks at the last two words of a possible place: a shift table says how far the
next place that could match lies, so most words are never looked at; where the shift is
zero, the patterns that end in those two words are compared with the text word by word.

Items are searched in blocks of bounded size, each sent to the executors in turn, so the
benchmark may be larger than a worker's memory.

Defined cases: null, empty and wordless texts have no words and no hits; null or wordless
items are never found; an item listed twice counts once; an empty benchmark hits nothing.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.text_hash import ALPHANUMERIC, LOWER, as_bytes, chain, hash_words, word_bounds
from civicflow.sources.tables import read_table

BLOCK_BYTES = 16_000_000  # benchmark text searched for at a time
FOUND = "n_words long, n_hit long, hits array<long>, items array<string>"


class Patterns:
    """Shift and suffix tables for all patterns of one number of words."""

    def __init__(self, size: int):
        self.size, self.suffix = size, min(2, size)
        self.shifts: dict[int, int] = {}
        self.ends: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))

    def add(self, item: str, words: tuple[bytes, ...], blocks: list[int]) -> None:
        """``blocks``: hashes of each ``suffix`` adjacent words of the pattern."""
        for i, block in enumerate(blocks):
            shift = len(blocks) - 1 - i
            self.shifts[block] = min(shift, self.shifts.get(block, shift))
        self.ends[blocks[-1]][words].add(item)


def _blocks(hashes: np.ndarray, suffix: int) -> np.ndarray:
    return chain(hashes[:-1], hashes[1:]) if suffix == 2 else hashes


def compile_patterns(items: list[tuple[str, bytes]], window: int) -> list[Patterns]:
    tables: dict[int, Patterns] = {}
    for item, data in items:
        data = data.translate(LOWER)
        starts, ends = word_bounds(data, ALPHANUMERIC)
        if not len(starts):
            continue
        words = [data[s:e] for s, e in zip(starts.tolist(), ends.tolist())]
        size = min(window, len(words))
        table = tables.setdefault(size, Patterns(size))
        blocks = _blocks(hash_words(data, starts, ends), table.suffix).tolist()
        for i in range(len(words) - size + 1):
            table.add(item, tuple(words[i:i + size]), blocks[i:i + size - table.suffix + 1])
    for table in tables.values():
        table.ends = {k: dict(v) for k, v in table.ends.items()}
    return list(tables.values())


def search(tables: list[Patterns], data: bytes, hit: np.ndarray | None = None) -> tuple[np.ndarray, set[str]]:
    """For each word of a text whether an occurrence covers it (added to ``hit``), and the items found."""
    data = data.translate(LOWER)
    starts, ends = word_bounds(data, ALPHANUMERIC)
    hit = np.zeros(len(starts), dtype=bool) if hit is None else hit
    found: set[str] = set()
    hashes = hash_words(data, starts, ends)
    for table in tables:
        if len(starts) < table.size:
            continue
        blocks = memoryview(_blocks(hashes, table.suffix))
        last, furthest = len(blocks), table.size - table.suffix + 1
        shifts, at = table.shifts, table.size - table.suffix
        while at < last:
            shift = shifts.get(blocks[at], furthest)
            if shift:
                at += shift
                continue
            end = at + table.suffix
            first = end - table.size
            patterns = table.ends.get(blocks[at])
            if patterns:
                words = tuple(data[starts[i]:ends[i]] for i in range(first, end))
                if words in patterns:
                    hit[first:end] = True
                    found |= patterns[words]
            at += 1
    return hit, found


def _scan(tables: Broadcast):
    """A column function that adds the hits of one block of items to those found before."""
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hits", pa.list_(pa.int64())),
                      ("items", pa.list_(pa.string()))])

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for data, old in zip(as_bytes(texts), before.to_pylist()):
            hit = None
            if old:
                hit = np.zeros(old["n_words"], dtype=bool)
                for start, end in zip(old["hits"][::2], old["hits"][1::2]):
                    hit[start:end] = True
            hit, names = search(tables.value, data or b"", hit)
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)) if hit.any() else hit[:0]
            out.append({"n_words": len(hit), "n_hit": int(hit.sum()), "hits": edges.astype(int).tolist(),
                        "items": sorted(names | set(old["items"] if old else ()))})
        return pa.array(out, kind)

    return scan


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = 10, item_col: str = "item_id",
                   benchmark_text: str = "text") -> Column:
    """A struct column: words, words hit, hit ranges and item ids found in ``text``."""
    spark = benchmark.sparkSession
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"),
                             benchmark[benchmark_text].alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = F.lit(None).cast("struct<n_words:bigint,n_hit:bigint,hits:array<bigint>,items:array<string>>")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        tables = spark.sparkContext.broadcast(
            compile_patterns([(r["item"], r["text"].encode()) for r in rows], window))

        found = _scan(tables)(text, found)
    return found


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of benchmark items, and which items."""
    docs = read_table(spark, sf_dir, "documents")
    found = benchmark_hits(docs["text"], read_table(spark, sf_dir, "benchmark"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))
