"""Idempotent keyed loads: dedup insert, insert-if-absent, dense surrogate ids, stamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators.common import scalar
from civicflow.session import checkpoint_root


def key_columns(key: str | Sequence[str]) -> list[str]:
    """The columns of a business key given as one name or several."""
    return [key] if isinstance(key, str) else list(key)


def one_row_per_key(df: DataFrame, key: str | Sequence[str], order: list[str] | None = None) -> DataFrame:
    """Keep one row per ``key`` (a column or several).

    With ``order`` the row with the least ordering tuple wins (deterministic);
    without it the rows of a key must be equal in every other column.  Both
    are plain aggregations, so they combine map-side before the shuffle and a
    hot key never lands whole in one task.
    """
    keys = key_columns(key)
    others = [c for c in df.columns if c not in keys]
    if order:
        winner = F.min_by(F.struct(*others), F.struct(*order)).alias("_w")
        return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])
    return df.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in others]).select(df.columns)


def absent_from(batch: DataFrame, target: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose ``key`` the target does not hold (reads only the key column).

    Target keys are unique by construction, so no de-duplication runs on the
    (large) target side before the anti join.
    """
    keys = key_columns(key)
    return batch.join(target.select(*keys), on=keys, how="left_anti")


def dedup_insert(batch: DataFrame, target: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows to insert: one per key of the batch, none whose key the target holds."""
    return absent_from(one_row_per_key(batch, key), target, key)


def current_max(target: DataFrame, id_col: str) -> int:
    """The table's largest surrogate id, 0 when it is empty."""
    return int(scalar(target.agg(F.max(id_col).alias("m")), "m", 0))


def assign_dense_ids(spark: SparkSession, keys: DataFrame, key: str | Sequence[str], id_col: str,
                     start_after: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + 1-based rank of ``key`` in code-point order.

    ``keys`` must hold each key once.  The keys are range-partitioned and sorted
    within partitions; each partition's count gives its offset (a table with
    one row per partition), so no single task ever sees all keys.  The range
    boundaries are sampled, so the partitioned keys are checkpointed before
    their offsets are counted; ids do not depend on the input's order.
    """
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (keys.repartitionByRange(n, *[F.col(c).asc() for c in key_columns(key)])
                  .sortWithinPartitions(*key_columns(key))
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_mid", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    per_partition = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_mid").alias("_first"))
    offsets = per_partition.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # One row per partition: a size bounded by configuration, safe to broadcast.
    joined = ranged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), on="_pid")
    return joined.withColumn(
        id_col, (F.lit(start_after) + F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
        .cast("long")).drop("_pid", "_mid", "_first", "_offset")


def stamp_lineage(df: DataFrame, run_ts, source: str | None = None) -> DataFrame:
    """Replace the load time with ``run_ts``; with ``source`` also name the source layer."""
    out = df.withColumn("ingested_at", F.lit(run_ts).cast("timestamp"))
    if source is not None:
        out = out.withColumn("source", F.lit(source))
    return out


def seed_missing(target: DataFrame, seeds: DataFrame, key: str) -> DataFrame:
    """Target rows plus the seed rows whose key the target lacks; existing rows keep their values."""
    return target.unionByName(absent_from(seeds, target, key), allowMissingColumns=True)
