"""The dataset registry: one entry per flat-file dataset drives its whole load.

An entry names the raw folder, the landing, staging and core tables, the
business key (one column or several), the date fields, the typed field rules, the surrogate-id
column, the never-filled foreign-key columns of the fact and the reference
check applied before core inserts.  Staging and core loads are generic over
entries, so another dataset (crime reports, permits) needs an entry only.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.operators.clean import EVICTION_RULES, require_key
from civicflow.operators.loads import (
    absent_from, assign_dense_ids, current_max, dedup_insert, key_columns, one_row_per_key, stamp_lineage,
)
from civicflow.operators.quality import flag_known
from civicflow.operators.records import FieldRule, extract_fields, fingerprint, type_fields


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    landing_table: str
    staging_table: str
    core_table: str
    business_key: str | tuple[str, ...]
    date_fields: tuple[str, ...]
    fields: tuple[FieldRule, ...]
    id_column: str
    fact_extras: tuple[tuple[str, str], ...] = ()
    reference: tuple[str, str] | None = None
    raw_dir: str | None = None

    def __post_init__(self):
        """The fields named in ``date_fields`` are dates, whatever their rules say."""
        rules = tuple(dataclasses.replace(r, kind="date") if r.name in self.date_fields else r for r in self.fields)
        object.__setattr__(self, "fields", rules)

    @property
    def key(self) -> list[str]:
        return key_columns(self.business_key)

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(r.name for r in self.fields)

    def staging_schema(self) -> T.StructType:
        kinds = {"text": T.StringType(), "date": T.DateType(), "int": T.IntegerType()}
        return T.StructType([T.StructField(r.name, kinds[r.kind]) for r in self.fields]
                            + [T.StructField("row_hash", T.StringType()),
                               T.StructField("ingested_at", T.TimestampType())])

    def core_schema(self) -> T.StructType:
        staged = {f.name: f for f in self.staging_schema().fields}
        extras = [T.StructField(n, T.StringType() if t == "string" else T.LongType())
                  for n, t in self.fact_extras]
        return T.StructType([T.StructField(self.id_column, T.LongType())] + [staged[n] for n in self.key]
                            + [staged[n] for n in self.field_names if n not in self.key]
                            + extras + [T.StructField("source", T.StringType()),
                                        T.StructField("ingested_at", T.TimestampType())])


# The registered eviction dataset.
EVICTIONS = DatasetSpec(
    name="evictions", landing_table="landing_raw/evictions_raw", staging_table="staging_clean/evictions",
    core_table="core/fact_evictions", business_key="case_number", date_fields=("filing_date",),
    fields=EVICTION_RULES, id_column="eviction_id", fact_extras=(("supervisor_id", "string"),),
    reference=("district", "district"))


def with_raw_dir(spec: DatasetSpec, raw_dir: str) -> DatasetSpec:
    return dataclasses.replace(spec, raw_dir=raw_dir)


def typed_records(spec: DatasetSpec, landing: DataFrame, keep_blank_flags: bool = False) -> DataFrame:
    return type_fields(extract_fields(landing, spec.fields), spec.fields, keep_blank_flags)


def staged_records(spec: DatasetSpec, landing: DataFrame) -> DataFrame:
    """Keyed, castable typed rows with their fingerprint (repeats kept)."""
    typed = require_key(typed_records(spec, landing), *spec.key).filter("cast_ok")
    return typed.withColumn("row_hash", fingerprint(spec.fields))


def stage(spec: DatasetSpec, landing: DataFrame, existing: DataFrame, run_ts) -> DataFrame:
    """Staging rows to append: one per fingerprint absent from ``existing``."""
    rows = staged_records(spec, landing).select(*spec.field_names, "row_hash")
    new = dedup_insert(rows, existing, "row_hash")
    return stamp_lineage(new, run_ts).select(*spec.staging_schema().fieldNames())


def core_candidates(spec: DatasetSpec, staging: DataFrame, dims: DataFrame | None) -> DataFrame:
    """Keyed staging versions passing the reference check (NULL passes)."""
    keyed = require_key(staging, *spec.key)
    if spec.reference is None or dims is None:
        return keyed
    column, dim_column = spec.reference
    flagged = flag_known(keyed, column, dims, dim_column, "int")
    return flagged.where(F.col(column).isNull() | F.col("_known")).drop("_known")


def refused_keys(spec: DatasetSpec, staging: DataFrame, dims: DataFrame | None) -> DataFrame:
    """Business keys none of whose versions passes the reference check."""
    keys = require_key(staging, *spec.key).select(*spec.key).distinct()
    return absent_from(keys, core_candidates(spec, staging, dims), spec.key)


def new_versions(spec: DatasetSpec, staging: DataFrame, core: DataFrame, dims: DataFrame | None) -> DataFrame:
    """The version to load for each business key the fact lacks (no ids yet).

    The version loaded is the earliest staged one (then the lowest
    fingerprint); known keys are never touched again.
    """
    key = spec.key
    versions = one_row_per_key(
        core_candidates(spec, staging, dims).select(*spec.field_names, "ingested_at", "row_hash"),
        key, order=["ingested_at", "row_hash"])
    return absent_from(versions.drop("ingested_at", "row_hash"), core, key)


def core_rows(spark: SparkSession, spec: DatasetSpec, staging: DataFrame, core: DataFrame,
              dims: DataFrame | None, run_ts) -> DataFrame:
    """Fact rows to append: :func:`new_versions` with dense new ids after the current maximum."""
    key = spec.key
    new = new_versions(spec, staging, core, dims)
    with_ids = assign_dense_ids(spark, new, key, spec.id_column, start_after=current_max(core, spec.id_column))
    for name, kind in spec.fact_extras:
        with_ids = with_ids.withColumn(name, F.lit(None).cast(kind))
    return stamp_lineage(with_ids, run_ts, source="staging").select(*spec.core_schema().fieldNames())


def quarantine(spec: DatasetSpec, landing: DataFrame, run_ts) -> DataFrame:
    """Keyed rows whose typed fields cannot be cast, with a ``bad_<field>`` code per failure."""
    typed = require_key(typed_records(spec, landing, keep_blank_flags=True), *spec.key)
    typed_rules = [r for r in spec.fields if r.kind != "text"]
    codes = F.array_compact(F.array(*[
        F.when(F.col(r.name).isNull() & ~F.col(f"{r.name}_blank"), F.lit(f"bad_{r.name}"))
        for r in typed_rules]))
    return typed.where(~F.col("cast_ok")).select(
        "source_file", "row_number", "ingested_at", F.array_sort(codes).alias("reasons"),
        F.lit(run_ts).cast("timestamp").alias("quarantined_at"))
