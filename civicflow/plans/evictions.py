"""Eviction notices: landing to typed staging to the core fact, plus checks and reports.

Every function of ``(spark, base_dir)`` reads the tables stored as
``<base_dir>/<name>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.jsonx import flat_record_hash
from civicflow.operators.clean import (
    extract_eviction_fields, require_key, typed_evictions, eviction_fingerprint,
)
from civicflow.operators.loads import assign_dense_ids, seed_missing, stamp_lineage
from civicflow.operators.quality import constraint_violations as constraint_rules
from civicflow.operators.quality import flag_known, null_and_orphan_counts
from civicflow.plans import registry
from civicflow.plans.registry import EVICTIONS
from civicflow.plans.schemas import EVICTION_CORE, EVICTION_STAGING
from civicflow.sources.tables import read_table

# Load time stamped on rows by the report jobs, so their results repeat exactly.
DEFAULT_RUN_TS = datetime(2025, 10, 1, tzinfo=timezone.utc)


# ------------------------------------------------------------------ operators on frames

def stage_evictions(landing: DataFrame, existing: DataFrame, run_ts) -> DataFrame:
    """Staging rows to append: keyed, castable, one per fingerprint absent from ``existing``."""
    return registry.stage(EVICTIONS, landing, existing, run_ts)


def eviction_quarantine(landing: DataFrame, run_ts) -> DataFrame:
    """Keyed rows whose date or district cannot be cast, with their reasons."""
    return registry.quarantine(EVICTIONS, landing, run_ts)


def core_candidates(staging: DataFrame, districts: DataFrame) -> DataFrame:
    """Keyed staging versions whose district is NULL or present in the dimension."""
    return registry.core_candidates(EVICTIONS, staging, districts)


def refused_core_cases(staging: DataFrame, districts: DataFrame) -> DataFrame:
    """Case numbers none of whose versions has a known (or NULL) district."""
    return registry.refused_keys(EVICTIONS, staging, districts)


def new_core_rows(spark: SparkSession, staging: DataFrame, core: DataFrame,
                  districts: DataFrame, run_ts) -> DataFrame:
    """Fact rows to append: one per case number the fact lacks, with dense new ids.

    The version loaded is the earliest staged one (then the lowest
    fingerprint); known case numbers are never touched again.
    """
    return registry.core_rows(spark, EVICTIONS, staging, core, districts, run_ts)


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# ------------------------------------------------------------------ jobs over base_dir

def landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "eviction_landing")


def json_field_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five eviction fields of every landed record as raw text."""
    return extract_eviction_fields(landing(spark, base_dir))


def eviction_typed_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record typed and cleaned, with ``cast_ok`` flagging failed casts."""
    return typed_evictions(landing(spark, base_dir))


def eviction_keyed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records that carry a business key ('' counts as a key)."""
    return require_key(typed_evictions(landing(spark, base_dir)), "case_number")


def staging_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """MD5 fingerprint of every castable typed record over its five business fields."""
    typed = typed_evictions(landing(spark, base_dir)).filter("cast_ok")
    return typed.select("source_file", "row_number", "ingested_at",
                        eviction_fingerprint().alias("row_hash"))


def eviction_staging(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Staging as loaded from all of landing into an empty staging table."""
    return stage_evictions(landing(spark, base_dir), empty(spark, EVICTION_STAGING), run_ts)


def eviction_staging_load(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Rows the staging load inserts into an empty staging table."""
    return eviction_staging(spark, base_dir, run_ts)


def eviction_core(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    districts = read_table(spark, base_dir, "district_ref")
    return new_core_rows(spark, eviction_staging(spark, base_dir, run_ts),
                         empty(spark, EVICTION_CORE), districts, run_ts)


def eviction_core_facts(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The case versions a load into an empty fact table inserts, without surrogate ids.

    Reports that need only the facts' fields read this and skip id assignment.
    """
    districts = read_table(spark, base_dir, "district_ref")
    return registry.new_versions(EVICTIONS, eviction_staging(spark, base_dir, run_ts),
                                 empty(spark, EVICTION_CORE), districts)


def eviction_core_load(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Core facts inserted from staging into an empty fact table."""
    return eviction_core(spark, base_dir, run_ts)


def surrogate_id_assign(spark: SparkSession, base_dir: str, max_id: int = 0) -> DataFrame:
    """Dense ids after ``max_id`` for the staged case numbers, in code-point order."""
    keys = eviction_staging(spark, base_dir).where(F.col("case_number").isNotNull()) \
        .select("case_number").distinct()
    return assign_dense_ids(spark, keys, "case_number", "eviction_id", start_after=max_id) \
        .select("case_number", "eviction_id")


def lineage_stamp(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Staging rows re-stamped for core: fresh load time and source layer name."""
    staged = eviction_staging(spark, base_dir, datetime(2020, 1, 1, tzinfo=timezone.utc))
    return stamp_lineage(staged, run_ts, source="staging").select("row_hash", "source", "ingested_at")


def report_view(core: DataFrame) -> DataFrame:
    """The publishable report: case number, address, filing date, reason and district."""
    return core.select("case_number", "address", "filing_date", "reason", "district")


def eviction_report_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report view over the core fact table."""
    return report_view(eviction_core_facts(spark, base_dir))


# Placeholder dimension rows: districts 1 to 11 named 'District n', and two
# placeholder supervisors, 'TBD Supervisor 1' and 'TBD Supervisor 2', in districts 1 and 2.
SEED_DISTRICTS = [(n, f"District {n}", None, None) for n in range(1, 12)]
SEED_SUPERVISORS = [("sup-01", "TBD Supervisor 1", 1, None, None, None),
                    ("sup-02", "TBD Supervisor 2", 2, None, None, None)]


def seed_districts(spark: SparkSession, districts: DataFrame) -> DataFrame:
    seeds = spark.createDataFrame(
        SEED_DISTRICTS, "district bigint, name string, population int, demographics string")
    return seed_missing(districts, seeds, "district")


def seed_supervisors(spark: SparkSession, supervisors: DataFrame) -> DataFrame:
    seeds = spark.createDataFrame(
        SEED_SUPERVISORS, "supervisor_id string, full_name string, district bigint, party string, "
                          "start_date date, end_date date")
    return seed_missing(supervisors, seeds, "supervisor_id")


def reference_seed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district dimension after seeding its placeholder keys."""
    seeded = seed_districts(spark, read_table(spark, base_dir, "district_ref"))
    return seeded.select("district", "name", "population")


def eviction_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL business keys and orphan district references in staging."""
    return null_and_orphan_counts(eviction_staging(spark, base_dir),
                                  read_table(spark, base_dir, "district_ref"))


def null_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records with no ``case_number`` key or a JSON null there."""
    return extract_eviction_fields(landing(spark, base_dir)).agg(
        F.count_if(F.col("case_number").isNull()).alias("null_case_numbers"))


def orphan_district_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed typed records whose district the dimension lacks."""
    keyed = require_key(typed_evictions(landing(spark, base_dir)), "case_number")
    flagged = flag_known(keyed, "district", read_table(spark, base_dir, "district_ref"),
                         "district", "int")
    return flagged.agg(F.count_if(F.col("district").isNotNull() & ~F.col("_known"))
                       .alias("missing_district_refs"))


def quarantine_split(landing_df: DataFrame, districts: DataFrame) -> DataFrame:
    """Each typed record with ``accepted`` and the sorted reasons it fails."""
    typed = typed_evictions(landing_df, keep_blank_flags=True)
    flagged = flag_known(typed, "district", districts, "district", "int")
    codes = F.array_compact(F.array(
        F.when(F.col("case_number").isNull(), F.lit("null_key")),
        F.when(F.col("filing_date").isNull() & ~F.col("filing_date_blank"), F.lit("bad_date")),
        F.when(F.col("district").isNull() & ~F.col("district_blank"), F.lit("bad_district")),
        F.when(F.col("district").isNotNull() & ~F.col("_known"), F.lit("unknown_district"))))
    return flagged.select("source_file", "row_number", "ingested_at",
                          (F.size(codes) == 0).alias("accepted"), F.array_sort(codes).alias("reasons"))


def write_quarantine_split(split: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Append accepted and rejected records to their own tables (one scan, split by the flag)."""
    split.where("accepted").drop("reasons").write.mode("append").parquet(accepted_path)
    split.where(~F.col("accepted")).write.mode("append").parquet(rejected_path)


def eviction_quarantine_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected landed records with every reason a record fails."""
    return quarantine_split(landing(spark, base_dir), read_table(spark, base_dir, "district_ref"))


def amendment_versions(staging: DataFrame) -> DataFrame:
    """Cases held in more than one staged version, with their distinct reasons."""
    grouped = staging.where(F.col("case_number").isNotNull()).groupBy("case_number").agg(
        F.count(F.lit(1)).alias("versions"), F.array_sort(F.collect_set("reason")).alias("reasons"))
    return grouped.where(F.col("versions") > 1)


def eviction_amendment_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eviction cases with several staged versions."""
    return amendment_versions(eviction_staging(spark, base_dir))


def replayed_files(landing_df: DataFrame, table_name: str) -> DataFrame:
    """Files landed more than once (or with repeated positions in one load)."""
    stats = landing_df.groupBy("source_file").agg(
        F.countDistinct("ingested_at").alias("loads"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct("row_number").alias("records"))
    return stats.where((F.col("loads") > 1) | (F.col("rows") > F.col("loads") * F.col("records"))) \
        .select(F.lit(table_name).alias("landing_table"), "source_file", "loads", "rows", "records")


def landing_replay_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed source files of both landing tables."""
    return replayed_files(landing(spark, base_dir), "eviction_landing").unionByName(
        replayed_files(read_table(spark, base_dir, "request_landing"), "request_landing"))


def landing_row_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable SHA-256 of every landed record, independent of key order and case."""
    return landing(spark, base_dir).select("source_file", "row_number", "ingested_at",
                                           flat_record_hash("data").alias("row_hash"))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offending rows per declared key, not-null, reference and vector-length rule."""
    def t(name):
        return read_table(spark, base_dir, name)
    return constraint_rules(t("supervisor_ref"), t("seat_history"), t("district_ref"),
                            t("roster_sightings"), t("request_vectors"))


REPORT_VIEW_NAME = "v_evictions_report"


def report_snapshot_export(spark: SparkSession, base_dir: str, root: str | None = None,
                           run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Publish the report view (export enabled), then run once with export disabled.

    Returns the version table: exactly one row, written after its snapshot.
    """
    from civicflow.session import scratch_path
    from civicflow.sources.export import export_snapshot, versions
    root = root or scratch_path(spark, "report-export")
    view = eviction_report_view(spark, base_dir)
    export_snapshot(spark, view, root, REPORT_VIEW_NAME, True, run_ts)
    export_snapshot(spark, view, root, REPORT_VIEW_NAME, False, run_ts)
    return versions(spark, root).select("exported_at", "source_view", "row_count")


# ------------------------------------------------------------------ result SQL
# DuckDB statements over the tables registered as views under their names.
# They state each job's result independently of Spark and back the tests.

EVICTION_TYPED_CTE = """
extracted AS (
  SELECT source_file, row_number, ingested_at,
         json_extract_string(data, '$.case_number') AS case_number,
         json_extract_string(data, '$.address') AS raw_address,
         json_extract_string(data, '$.filing_date') AS raw_date,
         json_extract_string(data, '$.reason') AS raw_reason,
         json_extract_string(data, '$.district') AS raw_district
  FROM eviction_landing),
flagged AS (
  SELECT *, (raw_date IS NULL OR raw_date = '') AS date_blank,
            (raw_district IS NULL OR raw_district = '') AS district_blank
  FROM extracted),
typed_all AS (
  SELECT source_file, row_number, ingested_at, case_number,
         trim(raw_address, ' ') AS address,
         CASE WHEN date_blank THEN NULL
              WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(raw_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(raw_date, '%m/%d/%Y') AS DATE) END AS filing_date,
         trim(raw_reason, ' ') AS reason,
         CASE WHEN district_blank THEN NULL
              WHEN regexp_full_match(raw_district, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(raw_district, ' ') AS INTEGER) END AS district,
         date_blank, district_blank
  FROM flagged),
typed AS (
  SELECT *, (date_blank OR filing_date IS NOT NULL) AND (district_blank OR district IS NOT NULL) AS cast_ok
  FROM typed_all),
fingerprinted AS (
  SELECT *, md5(json_object('address', address, 'case_number', case_number, 'district', district,
                            'filing_date', filing_date, 'reason', reason)::VARCHAR) AS row_hash
  FROM typed WHERE cast_ok),
staging AS (
  SELECT DISTINCT ON (row_hash) case_number, address, filing_date, reason, district, row_hash,
         TIMESTAMPTZ '2025-10-01 00:00:00+00' AS ingested_at
  FROM fingerprinted WHERE case_number IS NOT NULL
  ORDER BY row_hash),
known AS (SELECT DISTINCT CAST(district AS INTEGER) AS district FROM district_ref WHERE district IS NOT NULL),
core AS (
  SELECT row_number() OVER (ORDER BY case_number) AS eviction_id, case_number,
         v.address, v.filing_date, v.reason, v.district,
         CAST(NULL AS VARCHAR) AS supervisor_id, 'staging' AS source,
         TIMESTAMPTZ '2025-10-01 00:00:00+00' AS ingested_at
  FROM (SELECT case_number, arg_min({'address': address, 'filing_date': filing_date, 'reason': reason,
                                     'district': district}, row_hash) AS v
        FROM staging s
        WHERE case_number IS NOT NULL
          AND (district IS NULL OR district IN (SELECT district FROM known))
        GROUP BY case_number))
"""

JSON_FIELD_EXTRACT_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT source_file, row_number, ingested_at, case_number, raw_address AS address,
       raw_date AS filing_date, raw_reason AS reason, raw_district AS district FROM extracted"""

EVICTION_TYPED_CLEAN_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT source_file, row_number, ingested_at, case_number, address, filing_date, reason, district, cast_ok
FROM typed"""

EVICTION_KEYED_ROWS_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT source_file, row_number, ingested_at, case_number, address, filing_date, reason, district, cast_ok
FROM typed WHERE case_number IS NOT NULL"""

STAGING_FINGERPRINT_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT source_file, row_number, ingested_at, row_hash FROM fingerprinted"""

EVICTION_STAGING_LOAD_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT case_number, address, filing_date, reason, district, row_hash, ingested_at FROM staging"""

EVICTION_CORE_LOAD_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT * FROM core"""

EVICTION_REPORT_VIEW_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT case_number, address, filing_date, reason, district FROM core"""

SURROGATE_ID_ASSIGN_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT case_number, row_number() OVER (ORDER BY case_number) AS eviction_id
FROM (SELECT DISTINCT case_number FROM staging WHERE case_number IS NOT NULL)"""

LINEAGE_STAMP_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT row_hash, 'staging' AS source, TIMESTAMPTZ '2025-10-01 00:00:00+00' AS ingested_at FROM staging"""

EVICTION_QUALITY_CHECKS_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT count(*) FILTER (WHERE case_number IS NULL) AS null_case_numbers,
       count(*) FILTER (WHERE district IS NOT NULL AND district NOT IN (SELECT district FROM known))
         AS missing_district_refs
FROM staging"""

NULL_KEY_COUNT_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT count(*) FILTER (WHERE case_number IS NULL) AS null_case_numbers FROM extracted"""

ORPHAN_DISTRICT_COUNT_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT count(*) FILTER (WHERE district IS NOT NULL AND district NOT IN (SELECT district FROM known))
  AS missing_district_refs
FROM typed WHERE case_number IS NOT NULL"""

EVICTION_QUARANTINE_SPLIT_SQL = f"""WITH {EVICTION_TYPED_CTE},
coded AS (
  SELECT source_file, row_number, ingested_at,
         list_sort(list_filter([
           CASE WHEN case_number IS NULL THEN 'null_key' END,
           CASE WHEN filing_date IS NULL AND NOT date_blank THEN 'bad_date' END,
           CASE WHEN district IS NULL AND NOT district_blank THEN 'bad_district' END,
           CASE WHEN district IS NOT NULL AND district NOT IN (SELECT district FROM known)
                THEN 'unknown_district' END], lambda x: x IS NOT NULL)) AS reasons
  FROM typed)
SELECT source_file, row_number, ingested_at, len(reasons) = 0 AS accepted, reasons FROM coded"""

EVICTION_AMENDMENT_VERSIONS_SQL = f"""WITH {EVICTION_TYPED_CTE}
SELECT case_number, count(*) AS versions, list_sort(list_distinct(list(reason))) AS reasons
FROM staging WHERE case_number IS NOT NULL
GROUP BY case_number HAVING count(*) > 1"""

LANDING_REPLAY_FILES_SQL = """
WITH stats AS (
  SELECT 'eviction_landing' AS landing_table, source_file, count(DISTINCT ingested_at) AS loads,
         count(*) AS rows, count(DISTINCT row_number) AS records
  FROM eviction_landing GROUP BY source_file
  UNION ALL
  SELECT 'request_landing', source_file, count(DISTINCT ingested_at), count(*), count(DISTINCT row_number)
  FROM request_landing GROUP BY source_file)
SELECT * FROM stats WHERE loads > 1 OR rows > loads * records"""

REFERENCE_SEED_LOAD_SQL = """
SELECT district, name, population FROM district_ref
UNION ALL
SELECT n AS district, 'District ' || n AS name, CAST(NULL AS INTEGER) AS population
FROM range(1, 12) t(n) WHERE n NOT IN (SELECT district FROM district_ref WHERE district IS NOT NULL)"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'supervisor_pk' AS rule, (SELECT coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM supervisor_ref GROUP BY supervisor_id
    HAVING count(*) > 1 OR supervisor_id IS NULL)) AS violations
UNION ALL SELECT 'supervisor_name_not_null', (SELECT count(*) FROM supervisor_ref WHERE full_name IS NULL)
UNION ALL SELECT 'seat_history_pk', (SELECT coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM seat_history GROUP BY supervisor_id, valid_from
    HAVING count(*) > 1 OR supervisor_id IS NULL OR valid_from IS NULL))
UNION ALL SELECT 'seat_district_fk', (SELECT count(*) FROM seat_history
    WHERE district IS NOT NULL AND district NOT IN (SELECT district FROM district_ref WHERE district IS NOT NULL))
UNION ALL SELECT 'supervisor_district_fk', (SELECT count(*) FROM supervisor_ref
    WHERE district IS NOT NULL AND district NOT IN (SELECT district FROM district_ref WHERE district IS NOT NULL))
UNION ALL SELECT 'sighting_supervisor_fk', (SELECT count(*) FROM roster_sightings
    WHERE supervisor_id IS NOT NULL
      AND supervisor_id NOT IN (SELECT supervisor_id FROM supervisor_ref WHERE supervisor_id IS NOT NULL))
UNION ALL SELECT 'vector_pk', (SELECT coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM request_vectors GROUP BY emb_id HAVING count(*) > 1 OR emb_id IS NULL))
UNION ALL SELECT 'vector_length', (SELECT count(*) FROM request_vectors
    WHERE embedding IS NOT NULL AND len(embedding) <> 64)"""


def eviction_core_refusals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case numbers the core load refuses because every version names an unknown district."""
    return refused_core_cases(eviction_staging(spark, base_dir), read_table(spark, base_dir, "district_ref"))

LANDING_ROW_HASH_SQL = r"""
WITH rows AS (SELECT *, row_number() OVER () AS rid FROM eviction_landing),
kv AS (SELECT rid, source_file, row_number, ingested_at, unnest(json_keys(data)) AS k, data FROM rows),
norm AS (
  SELECT rid, source_file, row_number, ingested_at, lower(k) AS k,
         regexp_replace(data->>k, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v
  FROM kv)
SELECT source_file, row_number, ingested_at,
       sha256('{' || string_agg(to_json(k) || ':' || coalesce(to_json(v), 'null'), ',' ORDER BY k) || '}') AS row_hash
FROM norm GROUP BY rid, source_file, row_number, ingested_at"""
