"""Status history of service requests, kept current by loads that may arrive in any order.

Each load stores the records it adds and the rebuilt intervals of only those requests that they
belong to.  A request's intervals are those of the latest load that touched it.  Loads write
folders of their own, and a list of loads, written last, names those that count: what a broken
load left behind is never read.  One load may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.dates import utc_date
from civicflow.functions.jsonx import extract_text_fields, nested_record_hash
from civicflow.functions.text import trim_unicode
from civicflow.plans.requests import landing
from civicflow.session import scratch_path
from civicflow.sources.tables import append, read_or_empty

PLACE = ("ingested_at", "source_file", "row_number")


def status_records(landed: DataFrame) -> DataFrame:
    """Each distinct record of a request at its first landing; records without a request id are left out."""
    fields = landed.select(*PLACE, nested_record_hash("data").alias("row_hash"),
                           extract_text_fields("data", ["service_request_id", "status"]).alias("f"))
    named = fields.select(trim_unicode("f.service_request_id").alias("service_request_id"), "row_hash",
                          F.struct(*PLACE, F.col("f.status").alias("status")).alias("landed")) \
        .where("service_request_id <> ''")
    return first_landings(named)


def first_landings(records: DataFrame) -> DataFrame:
    return records.groupBy("service_request_id", "row_hash").agg(F.min("landed").alias("landed"))


def status_intervals(records: DataFrame) -> DataFrame:
    """One row per request and stretch of unchanged status; a missing status is a status too."""
    moments = records.groupBy("service_request_id", F.col("landed.ingested_at").alias("valid_from")) \
        .agg(F.max("landed")["status"].alias("status"))
    order = Window.partitionBy("service_request_id").orderBy("valid_from")
    changes = moments.withColumn("first", F.row_number().over(order) == 1) \
        .withColumn("same", F.col("status").eqNullSafe(F.lag("status").over(order))).where("first OR NOT same")
    return changes.select("service_request_id", "status", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def _finished(spark: SparkSession, warehouse: str) -> list[str]:
    loads = read_or_empty(spark, f"{warehouse}/loads", spark.createDataFrame([], "load long, attempt string").schema)
    return [r["attempt"] for r in loads.orderBy("load").collect()]


def load_statuses(spark: SparkSession, landed: DataFrame, warehouse: str) -> None:
    """Fit the landed records into the stored history; records that it already holds change nothing."""
    finished = _finished(spark, warehouse)
    attempt = f"load={len(finished)}/attempt-{uuid.uuid4().hex}"
    new = status_records(landed)
    stored = None
    if finished:
        stored = spark.read.parquet(*[f"{warehouse}/records/{a}" for a in finished])
        earlier = first_landings(stored).withColumnRenamed("landed", "known")
        new = new.join(earlier, ["service_request_id", "row_hash"], "left") \
            .where("known IS NULL OR landed < known").drop("known")
    new.write.parquet(f"{warehouse}/records/{attempt}")
    records = new = spark.read.parquet(f"{warehouse}/records/{attempt}")
    if stored is not None:
        touched = new.select("service_request_id").distinct()
        records = first_landings(new.unionByName(stored.join(touched, "service_request_id", "left_semi")))
    status_intervals(records).withColumn("load", F.lit(len(finished)).cast("long")) \
        .write.parquet(f"{warehouse}/intervals/{attempt}")
    append(spark.range(1).select(F.lit(len(finished)).cast("long").alias("load"), F.lit(attempt).alias("attempt")),
           f"{warehouse}/loads")


def stored_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """The history as of the last finished load."""
    intervals = spark.read.parquet(*[f"{warehouse}/intervals/{a}" for a in _finished(spark, warehouse)])
    latest = intervals.groupBy("service_request_id").agg(F.max("load").alias("load"))
    return intervals.join(latest, ["service_request_id", "load"]) \
        .select("service_request_id", "status", "valid_from", "valid_to")


def request_status_history(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load what landed on odd days of the month, then the rest, much of it older, and return the stored history."""
    warehouse = warehouse or scratch_path(spark, "status-history")
    odd_day = F.dayofmonth(utc_date("ingested_at")) % 2 == 1
    for part in (odd_day, ~odd_day):
        load_statuses(spark, landing(spark, base_dir).where(part), warehouse)
    return stored_history(spark, warehouse)
