"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are tokenised once and described by small rows: pieces with their lengths and
checksums.  Full pieces are sequences by themselves.  The rest is packed by bulk-
synchronous best fit: lengths are whole numbers below the sequence length, so pieces of
one length are interchangeable and a round can place whole ranks of them.  Each round
sweeps the open gaps from the tightest; a gap takes the longest piece that fits, ranks
beyond the shorter side wait, gaps are updated and the next round begins.  The
rounds need only the number of pieces of each length (at most one row per length),
whatever the size of the corpus; placing of pieces by rank is a distributed join.

Defined cases: a null or empty text is its end token alone; special token strings in a
text are encoded as the tokenizer does; repeated rows are packed as often as they occur;
an empty table gives no rows.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.text_hash import text_parts
from civicflow.session import scratch_path
from civicflow.sources.tables import read_table

CACHED_WORDS = 200_000    # encoded words remembered by one worker
TOGETHER = 50             # new words encoded as one text
SPLIT_BYTES = 1 << 20     # text split into words together

PIECES = "id long, piece int, start long, length long, ids_crc32 long"

# Between words that are encoded together; a token of its own.
_MARK = "\x01"
# Texts that may lower-case differently before than after normalisation, or hold special tokens.
_AS_IT_IS = r"[\p{M}Σİ]|<\|"
# A comma or full stop between a letter and white space is a token sequence of its own.
_STOP = r"([a-zà-öø-ÿ])([.,])([ \n]|$)"


class WordIds:
    """Token ids of texts, remembering those of words met before.

    The tokenizer lower-cases and never joins text across white space, so a text's ids are its
    words' ids.
    """

    def __init__(self, path: str):
        # Spark runs a worker for each core; threads of the tokenizer's own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.mark, = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}    # 32-bit ids of each word
        self.earlier: dict[str, bytes] = {}  # words known before; those met again move over

    def learn(self, words: pa.Array) -> None:
        plain, marked = pc.match_substring_regex(words, "^[a-z]+$"), pc.match_substring(words, _MARK)
        # Words of plain letters need no normalisation or splitting.
        for word in words.filter(plain).to_pylist():
            self.known[word] = array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()
        for word in words.filter(marked).to_pylist():
            self.known[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        rest = words.filter(pc.invert(pc.or_(plain, marked))).to_pylist()
        groups = [rest[i:i + TOGETHER] for i in range(0, len(rest), TOGETHER)]
        joined = [f" {_MARK} ".join(group) + f" {_MARK}" for group in groups]
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoding.ids, np.uint32)
            ends = np.flatnonzero(ids == self.mark)
            for word, low, high in zip(group, [0, *(ends + 1)], ends):
                self.known[word] = ids[low:high].tobytes()

    def ids_of(self, words: pa.Array) -> list[bytes]:
        """The ids of distinct ``words``."""
        if len(self.known) > CACHED_WORDS // 2:
            self.known, self.earlier = {}, self.known
        texts = words.to_pylist()
        for word in texts:
            if word not in self.known and word in self.earlier:
                self.known[word] = self.earlier[word]
        self.learn(words.filter(pa.array([word not in self.known for word in texts], pa.bool_())))
        return [self.known[word] for word in texts]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null one has none."""
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.match_substring_regex(texts, _AS_IT_IS), texts, pc.utf8_lower(texts))
        texts = pc.replace_substring_regex(texts, _STOP, r"\1 \2\3")
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        known, places = self.ids_of(coded.dictionary), coded.indices.to_numpy()
        ends = pc.list_value_length(split).to_numpy().cumsum(dtype=np.int64)
        ids = np.frombuffer(b"".join(known), np.uint32)
        limits = np.append(0, np.cumsum([len(x) // 4 for x in known], dtype=np.int64))
        for low, high in zip([0, *ends[:-1]], ends):
            first = limits[places[low:high]]
            sizes = limits[places[low:high] + 1] - first
            before = sizes.cumsum() - sizes
            yield ids[np.repeat(first - before, sizes) + np.arange(sizes.sum())]


_WORD_IDS: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document cut into pieces of at most ``length`` tokens (columns of ``PIECES``)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WORD_IDS.get(tokenizer) or _WORD_IDS.setdefault(tokenizer, WordIds(tokenizer))
        # Little text at a time, since its words take several times its room.
        for batch in (part for whole in batches for part in text_parts(whole, 1, SPLIT_BYTES)):
            out = []
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, at in enumerate(range(0, len(ids), length)):
                    part = ids[at:at + length]
                    out.append((doc, piece, at, len(part), zlib.crc32(part)))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).mapInArrow(cut, PIECES)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first rank, last rank + 1, first sequence, offset)`` that place every piece.

    ``counts`` has the number of pieces of each length.  Sequences are opened for the longest
    pieces left; all open gaps of one size then take their best fit together.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, count in counts.items():
        left[size] = count
    used = np.zeros(capacity + 1, dtype=np.int64)
    runs, sequence = [], 0

    def place(size: int, count: int, first: int, offset: int) -> None:
        runs.append((size, int(used[size]), int(used[size]) + count, first, offset))
        used[size] += count
        left[size] -= count

    for longest in range(capacity, 0, -1):
        while left[longest]:
            opened = -(-int(left[longest]) // (capacity // longest))
            place(longest, opened, sequence, 0)
            gaps = [(capacity - longest, sequence, opened)]
            sequence += opened
            while gaps:  # one round: from the tightest gap on, each takes its best fit
                updated = []
                for gap, first, count in sorted(gaps):
                    fits = np.flatnonzero(left[:gap + 1])
                    if len(fits):
                        size = int(fits[-1])
                        taken = min(count, int(left[size]))
                        place(size, taken, first, capacity - gap)
                        updated.append((gap - size, first, taken))
                        if taken < count:
                            updated.append((gap, first + taken, count - taken))
                gaps = updated
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; written once, since ranks must not change."""
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    # Pieces of one length are numbered in groups, since a third of all may have the same length.
    groups = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))) \
        .write.parquet(path)
    pieces = spark.read.parquet(path)
    sizes = pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = best_fit_plan(counts, capacity)
    # The plan depends on the lengths that occur, not on the number of pieces.
    plan = spark.createDataFrame(runs, "length long, low long, high long, first long, offset long")
    rank = F.row_number().over(Window.partitionBy("length", "group").orderBy("id", "piece")) - 1
    ranked = pieces.withColumn("rank", rank).join(firsts, ["length", "group"]) \
        .withColumn("rank", F.col("rank") + F.col("before")).drop("before", "group")
    place = F.broadcast(plan.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("high", "low", "first", "offset"))).alias("runs")))
    run = F.expr("filter(runs, r -> r.high > rank)[0]")
    return ranked.join(place, "length").withColumn("run", run).select(
        *[c for c in pieces.columns if c != "group"],
        (F.col("run.first") + F.col("rank") - F.col("run.low")).alias("sequence_id"), F.col("run.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece with its sequence and offset."""
    return pack(token_pieces(docs, tokenizer, length, end_id), length).withColumnRenamed("id", "doc_id")


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 4096 tokens as best fit can."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
