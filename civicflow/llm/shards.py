"""Contiguous shards of nearly equal size, by global prefix sums of document sizes.

Documents are range-partitioned and sorted by text hash, so equal texts lie side by
side.  Each partition's total gives the next one's start; a document belongs to the
shard in which its first byte falls when the whole is cut at equal targets.  No task
and no driver step sees more than one partition, plus one row for each partition.

Shards differ from the target by less than one document plus the tolerance for groups:
equal texts stay in one shard unless together they exceed ``group_share`` of a target.

Defined cases: null texts count as empty (size 1); ties are ordered by document id;
repeated rows each get a slot of their own; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.session import checkpoint_root
from civicflow.sources.tables import read_table


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    group_share: float = 0.01) -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each document."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("crc"), F.xxhash64(text).alias("group"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The ranges are sampled, so the ranged rows are written before their totals are taken.
    ranged = rows.repartitionByRange(parts, "group", "id").sortWithinPartitions("group", "id") \
        .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"),
                                        F.min("row").alias("first_row")) \
        .select("part", "first_row", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    whole = ranged.agg(F.sum("size")).first()[0] or 1
    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))) \
        .join(F.broadcast(totals), "part") \
        .select("id", "size", "crc", "group", (F.col("start") + F.col("bytes_before")).alias("start"),
                (F.col("row") - F.col("first_row") + F.col("rows_before")).alias("place"))
    cut = lambda start: F.least(F.floor(start * shards / F.lit(whole)), F.lit(shards - 1)).cast("int")
    placed = placed.withColumn("shard", cut(F.col("start").cast("double"))).checkpoint()
    # At most one group lies across each of the shards - 1 cuts.
    ends = placed.groupBy("shard").agg(F.max_by("group", "place").alias("group"))
    split = placed.join(F.broadcast(ends.select("group").distinct()), "group").groupBy("group").agg(
        F.min("shard").alias("first_shard"), F.sum("size").alias("bytes")) \
        .where(F.col("bytes") <= group_share * whole / shards).drop("bytes")
    placed = placed.join(F.broadcast(split), "group", "left") \
        .withColumn("shard", F.coalesce("first_shard", "shard"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("place") - F.col("first_place")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put every document into one of 16 contiguous shards of nearly equal bytes."""
    out = balanced_shards(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
