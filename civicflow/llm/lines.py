"""Removal of lines that many documents share.

Each line becomes a 64-bit hash of its key: the line without white space at its ends,
A-Z lower-cased.  Occurrences are sorted by hash, then document and position, and only
the first ``min_documents`` of each hash travel, so a line found in a third of all
documents costs no task more than a rare one.  The result for a document is a sparse
bitmap: 64-line words with a bit set for every line it loses.  Texts are only read
again to apply it.

Defined cases: a null or empty text is one empty line; lines without a key are never
dropped; a line repeated within one document counts once; a repeated row (same id and
text) is the same document; an empty table gives no rows.  Other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.session import scratch_path
from civicflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# One row for each document, by the rule alone.
SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(range(len(parts))) AS pos, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (key IN (FROM shared)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (key NOT IN (FROM shared)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), UPPER, LOWER)


def _text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shared_line_bitmaps(docs: DataFrame, id_col: str, text_col: str, min_documents: int,
                        keep_first: bool) -> DataFrame:
    """``doc`` (id and text hash) with ``dropped``: 64-line word number to the bits of its dropped lines."""
    spark = docs.sparkSession
    hashes = F.transform(_text_lines(docs[text_col]),
                         lambda line: F.when(line_key(line) != "", F.xxhash64(line_key(line))))
    path = scratch_path(spark, "lines")
    docs.select(document_key(docs, id_col, text_col).alias("doc"), F.posexplode(hashes).alias("pos", "line")) \
        .where("line IS NOT NULL").write.parquet(path)
    lines = spark.read.parquet(path)
    once = lines.groupBy("line", "doc").agg(F.min("pos").alias("pos"))
    rank = F.row_number().over(Window.partitionBy("line").orderBy("doc", "pos"))
    # Written, so that Spark can split the join below where a line is very common.
    shared_path = scratch_path(spark, "shared-lines")
    once.withColumn("rank", rank).where(F.col("rank") <= min_documents).groupBy("line").agg(
        F.count("*").alias("documents"), F.min(F.struct("doc", "pos")).alias("first")) \
        .where(F.col("documents") == min_documents).select("line", "first").write.parquet(shared_path)
    drops = lines.join(spark.read.parquet(shared_path), "line")
    if keep_first:
        drops = drops.where(F.struct("doc", "pos") != F.col("first"))
    words = drops.groupBy("doc", F.expr("pos DIV 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    return words.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def document_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    return F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``row`` (the whole input row), ``n_lines``, ``n_dropped`` and ``kept`` (the remaining text).

    Lines whose key at least ``min_documents`` documents hold are dropped everywhere, or,
    with ``keep_first``, everywhere but at their first place by document id and position.
    """
    bitmaps = shared_line_bitmaps(docs, id_col, text_col, min_documents, keep_first)
    rows = docs.select(document_key(docs, id_col, text_col).alias("doc"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    lines = _text_lines(F.col("row")[text_col])
    kept = F.expr(f"""filter(split(coalesce(row.`{text_col}`, ''), '\\n'), (line, i) ->
        coalesce(getbit(element_at(dropped, CAST(i DIV 64 AS INT)), i % 64), 0) = 0)""")
    return rows.join(bitmaps, "doc", "left").select(
        "row", F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), lines).otherwise(kept).alias("left")) \
        .select("row", "n_lines", (F.col("n_lines") - F.size("left")).alias("n_dropped"),
                F.array_join("left", "\n").alias("kept"))


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share; per document, what is left."""
    out = drop_shared_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
