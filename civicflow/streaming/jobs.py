"""Streaming landing, staging, first-arrival dedup and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.jsonx import nested_record_hash
from civicflow.operators.clean import STAGING_EVICTION_COLUMNS, staged_eviction_rows, staged_request_rows
from civicflow.plans.evictions import eviction_quarantine
from civicflow.plans.schemas import EVICTION_STAGING
from civicflow.session import ship_to_workers
from civicflow.sources.json_landing import landing_from_lines, number_lines

LANDING_SOURCE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("data", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written so far by a batch-folder sink (``batch_id`` column included)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    spark.createDataFrame([], schema).write.mode("append").parquet(root)
    return spark.read.schema(full).parquet(root)


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_dir(root, batch_id))


def start_json_landing_stream(spark: SparkSession, watch_dir: str, landing_root: str,
                              quarantine_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Land new JSON-lines files of ``watch_dir`` as they appear.

    The file source records processed files in the checkpoint, so a restart
    never lands a file twice; each line gets its position, stable hash and
    the batch's load time, and lines that are not JSON objects are
    quarantined.
    """
    ship_to_workers(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(watch_dir).select(
        "value", F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"))

    def land(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch.withColumn("_m", F.monotonically_increasing_id()))
        landed, rejected = landing_from_lines(numbered, F.current_timestamp())
        _write_batch(landed, landing_root, batch_id)
        _write_batch(rejected, quarantine_root, batch_id)

    writer = lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_eviction_staging_stream(spark: SparkSession, landing_dir: str, staging_dir: str,
                                  quarantine_dir: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Keep eviction staging current from a landing folder read as a stream.

    Two queries share the source.  Staging keeps the first row of every
    fingerprint in keyed streaming state (rows sharing a fingerprint are equal
    in all staged fields), so a late repeat is never staged twice and each
    batch costs work proportional to the batch, not to the table.  The
    Parquet sinks commit through their checkpoints (exactly once, restartable).
    Quarantine receives keyed rows whose date or district cannot be cast.
    """
    reader = spark.readStream.schema(LANDING_SOURCE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)
    batch_ts = F.current_timestamp()
    staged = staged_eviction_rows(source).select(*STAGING_EVICTION_COLUMNS) \
        .dropDuplicates(["row_hash"]).withColumn("ingested_at", batch_ts) \
        .select(*EVICTION_STAGING.fieldNames())
    bad = eviction_quarantine(source, batch_ts)
    queries = []
    for frame, sink, name in ((staged, staging_dir, "staging"), (bad, quarantine_dir, "quarantine")):
        queries.append(frame.writeStream.format("parquet").option("path", sink)
                       .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
                       .outputMode("append").trigger(availableNow=True).start())
    return queries


LANDED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("data", T.StringType()),
    T.StructField("row_hash", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

COUNTS = T.StructType([
    T.StructField("district", T.IntegerType()),
    T.StructField("opened_date", T.DateType()),
    T.StructField("requests", T.LongType()),
])

FIRST_ARRIVAL = T.StructType([
    T.StructField("row_hash", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def start_first_arrival_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the first arrival of each request record from a landing stream.

    Identity is the stable record hash; the keyed state remembers every
    identity seen with its earliest row and the times of the first and last
    batch that held it.  Where these are one batch, the identity is new;
    otherwise the row is a repeat and dropped, however late it comes.  Each
    batch has a folder of its own (read with :func:`read_batches`), which a
    repeated batch writes anew.
    """
    reader = spark.readStream.schema(LANDING_SOURCE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ship_to_workers(spark)
    # The digest is kept as bytes, half the size of its text.  Missing values sort last.
    order = [part for name in ("ingested_at", "source_file", "row_number")
             for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    rows = reader.parquet(landing_dir).select(
        F.unhex(nested_record_hash("data")).alias("digest"), F.struct(*order).alias("row"),
        F.current_timestamp().alias("batch_time"))
    seen = rows.groupBy("digest").agg(F.min("row").alias("row"), F.min("batch_time").alias("first_batch"),
                                      F.max("batch_time").alias("last_batch"))
    firsts = seen.where(F.col("first_batch") == F.col("last_batch")).select(
        F.lower(F.hex("digest")).alias("row_hash"), "row.source_file", "row.row_number", "row.ingested_at")

    def keep(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink_dir, batch_id)

    return (firsts.writeStream.outputMode("update").foreachBatch(keep)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_daily_district_counts(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily request counts per district from a landing stream, late arrivals in their own day.

    Rows are staged as in the batch load; the stream keeps one copy per
    fingerprint (unbounded dedup state, since repeats may come at any time)
    and a running count per (district, opened_date); each batch rewrites the
    result table whole into a new batch folder (read with :func:`latest_batch`).
    """
    reader = spark.readStream.schema(LANDING_SOURCE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    staged = staged_request_rows(reader.parquet(landing_dir)) \
        .where(F.col("opened_date").isNotNull()).select("row_hash", "district", "opened_date")
    counts = staged.dropDuplicates(["row_hash"]).groupBy("district", "opened_date") \
        .agg(F.count(F.lit(1)).alias("requests"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest batch folder of a sink that rewrites its whole result per batch."""
    rows = read_batches(spark, root, schema)
    newest = rows.agg(F.max("batch_id").alias("b")).first()["b"]
    return rows.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
