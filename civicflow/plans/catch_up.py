"""Incremental runs of registered datasets, with a ledger of the runs that finished.

A catch-up reads only what was landed since the last finished run and takes it through staging to
core, whatever number of months that covers.  Each attempt writes folders of its own, and the
ledger, written last, names the attempts that count.  What a broken attempt left behind is never
read, so the next one repeats it whole.  One catch-up of a dataset may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.dates import month_start, utc_date
from civicflow.functions.hashing import json_md5
from civicflow.operators.accountability import normalize_votes, unrecognized_roll_calls
from civicflow.operators.clean import staged_request_rows
from civicflow.operators.loads import (
    absent_from, assign_dense_ids, current_max, key_columns, one_row_per_key, stamp_lineage,
)
from civicflow.plans import registry
from civicflow.plans.evictions import DEFAULT_RUN_TS
from civicflow.plans.registry import EVICTIONS
from civicflow.plans.requests import request_quarantine, with_business_key
from civicflow.session import scratch_path
from civicflow.sources.tables import append, read_or_empty, read_table

LEDGER = ("dataset string, month date, landing_rows long, staged_rows long, core_rows long, "
          "first_date date, last_date date, attempt string, finished_at timestamp")


@dataclass(frozen=True)
class Dataset:
    """A registry entry for incremental runs.

    ``stage`` turns landed rows into typed rows with ``row_hash`` and ``ingested_at``; ``reject``
    gives the landed rows it cannot read; ``loadable`` keeps the staged rows that may enter core.
    """

    name: str
    staging_table: str
    core_table: str
    business_key: tuple[str, ...]
    date_field: str
    id_column: str
    stage: Callable[[DataFrame], DataFrame]
    reject: Callable[[DataFrame], DataFrame]
    loadable: Callable[[DataFrame], DataFrame] = lambda staged: staged


def eviction_dataset(districts: DataFrame) -> Dataset:
    return Dataset(
        EVICTIONS.name, EVICTIONS.staging_table, EVICTIONS.core_table, tuple(EVICTIONS.key), EVICTIONS.date_fields[0],
        EVICTIONS.id_column,
        stage=lambda landed: registry.staged_records(EVICTIONS, landed).drop("source_file", "row_number", "cast_ok"),
        reject=lambda landed: registry.quarantine(EVICTIONS, landed, DEFAULT_RUN_TS).drop("quarantined_at"),
        loadable=lambda staged: registry.core_candidates(EVICTIONS, staged, districts))


def request_dataset() -> Dataset:
    return Dataset(
        "requests", "staging_clean/requests", "core/fact_requests", ("business_key",), "opened_date", "case_id",
        stage=lambda landed: with_business_key(staged_request_rows(landed)).drop("source_file", "row_number", "date_ok"),
        reject=lambda landed: request_quarantine(landed, DEFAULT_RUN_TS).drop("quarantined_at"))


def vote_dataset(supervisors: DataFrame) -> Dataset:
    def stage(landed: DataFrame) -> DataFrame:
        votes = normalize_votes(landed, supervisors, carry=("ingested_at",)).drop("source_hash")
        return votes.withColumn("row_hash", json_md5(**{c: c for c in ("file_no", "supervisor_id", "vote", "vote_date")}))

    return Dataset("votes", "staging_clean/votes", "core/fact_votes", ("file_no", "supervisor_id", "vote_date"),
                   "vote_date", "vote_id", stage, reject=lambda landed: unrecognized_roll_calls(landed, supervisors))


def ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per dataset and month of finished runs."""
    return read_or_empty(spark, f"{warehouse}/ledger", spark.createDataFrame([], LEDGER).schema)


def finished_rows(spark: SparkSession, warehouse: str, dataset: str, table: str) -> DataFrame | None:
    """What the finished runs of ``dataset`` wrote to ``table``; None before the first one."""
    attempts = ledger(spark, warehouse).where(F.col("dataset") == dataset).select("attempt").distinct().collect()
    return spark.read.parquet(*[f"{warehouse}/{table}/{r['attempt']}" for r in attempts]) if attempts else None


def _after(month: date) -> datetime:
    return datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)


def catch_up(spark: SparkSession, dataset: Dataset, landing: DataFrame, warehouse: str, run_ts,
             before: datetime | None = None) -> int:
    """Run ``dataset`` over the months landed since its last finished run (those ``before`` a month's start, if given).

    Rows staged or loaded earlier are not touched: staging takes new fingerprints, core takes
    business keys it lacks, each with its earliest version that may be loaded.  Returns the number
    of rows added to core.
    """
    last = ledger(spark, warehouse).where(F.col("dataset") == dataset.name).agg(F.max("month").alias("m")).first()["m"]
    if last:
        landing = landing.where(F.col("ingested_at") >= F.lit(_after(last)))
    if before:
        landing = landing.where(F.col("ingested_at") < F.lit(before))
    attempt = f"attempt-{uuid.uuid4().hex}"
    month = month_start(utc_date("ingested_at")).alias("month")
    landed = landing.groupBy(month).agg(F.count(F.lit(1)).alias("landing_rows"))
    if landed.isEmpty():
        return 0

    def write(rows: DataFrame, table: str) -> DataFrame:
        rows.write.parquet(f"{warehouse}/{table}/{attempt}")
        return spark.read.parquet(f"{warehouse}/{table}/{attempt}")

    write(dataset.reject(landing), f"quarantine/{dataset.name}")
    staged = one_row_per_key(dataset.stage(landing), "row_hash", order=["ingested_at"])
    known = finished_rows(spark, warehouse, dataset.name, dataset.staging_table)
    staged = write(staged if known is None else absent_from(staged, known, "row_hash"), dataset.staging_table)

    key = key_columns(dataset.business_key)
    versions = one_row_per_key(dataset.loadable(staged), key, order=["ingested_at", "row_hash"])
    known = finished_rows(spark, warehouse, dataset.name, dataset.core_table)
    new = versions if known is None else absent_from(versions, known, key)
    new = assign_dense_ids(spark, new.withColumn("month", month), key, dataset.id_column,
                           start_after=0 if known is None else current_max(known, dataset.id_column))
    core = write(stamp_lineage(new.drop("row_hash"), run_ts, source="staging"), dataset.core_table)

    added = staged.groupBy(month).agg(F.count(F.lit(1)).alias("staged_rows"))
    loaded = core.groupBy("month").agg(F.count(F.lit(1)).alias("core_rows"), F.min(dataset.date_field).alias("first_date"),
                                       F.max(dataset.date_field).alias("last_date"))
    entries = landed.join(added, "month", "left").join(loaded, "month", "left").fillna(0, ["staged_rows", "core_rows"])
    append(entries.select(F.lit(dataset.name).alias("dataset"), "month", "landing_rows", "staged_rows", "core_rows",
                          "first_date", "last_date", F.lit(attempt).alias("attempt"),
                          F.lit(run_ts).cast("timestamp").alias("finished_at")).coalesce(1), f"{warehouse}/ledger")
    return core.count()


def dataset_catch_up_runs(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring evictions and service requests up to date in two steps, the second reading only what came after the
    first, and return the ledger."""
    warehouse = warehouse or scratch_path(spark, "catch-up")
    datasets = {"eviction_landing": eviction_dataset(read_table(spark, base_dir, "district_ref")),
                "request_landing": request_dataset()}
    for before in (datetime(2022, 1, 1, tzinfo=timezone.utc), None):
        for table, dataset in datasets.items():
            catch_up(spark, dataset, read_table(spark, base_dir, table), warehouse, DEFAULT_RUN_TS, before)
    return ledger(spark, warehouse).select("dataset", "month", "landing_rows", "staged_rows", "core_rows")


def vote_dataset_run(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load roll calls as they stood at the start of 2022 and then of 2026; a vote once loaded stays as it is."""
    warehouse = warehouse or scratch_path(spark, "votes")
    dataset = vote_dataset(read_table(spark, base_dir, "supervisor_ref"))
    for run_ts in (datetime(2022, 1, 1, tzinfo=timezone.utc), datetime(2026, 1, 1, tzinfo=timezone.utc)):
        catch_up(spark, dataset, read_table(spark, base_dir, "roll_calls"), warehouse, run_ts, before=run_ts)
    return finished_rows(spark, warehouse, "votes", dataset.core_table).select(
        "vote_id", *dataset.business_key, "vote", "source", "ingested_at")
