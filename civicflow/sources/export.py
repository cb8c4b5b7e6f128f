"""Versioned snapshot export of a report view.

A run writes the complete snapshot into a new version folder, then appends
one row to the version table.  Readers follow the newest version row, so a
failed or partial export is never visible and the previous snapshot stays
current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicflow.sources.tables import read_or_empty
from pyspark.sql import types as T

VERSIONS = T.StructType([
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("source_view", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("snapshot_path", T.StringType()),
])


def export_snapshot(spark: SparkSession, view: DataFrame, root: str, source_view: str,
                    enabled: bool, run_ts) -> bool:
    """Publish ``view`` as a new snapshot version under ``root`` when ``enabled``."""
    if not enabled:
        return False
    snapshot = f"{root.rstrip('/')}/snapshots/{source_view}-{uuid.uuid4().hex}"
    rows = Observation(f"export-{uuid.uuid4().hex[:8]}")
    view.observe(rows, F.count(F.lit(1)).alias("row_count")).write.mode("error").csv(
        snapshot, header=True)
    version = spark.createDataFrame(
        [(run_ts, source_view, int(rows.get["row_count"]), snapshot)], VERSIONS)
    version.write.mode("append").parquet(f"{root.rstrip('/')}/versions")
    return True


def versions(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root.rstrip('/')}/versions", VERSIONS)


def current_snapshot(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete snapshot, or None before the first export."""
    newest = versions(spark, root).orderBy(F.col("exported_at").desc()).select("snapshot_path").first()
    if newest is None:
        return None
    reader = spark.read.option("header", True)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(newest["snapshot_path"])
