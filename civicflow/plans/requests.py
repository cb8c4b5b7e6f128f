"""Service requests: JSON landing to typed staging to the core fact, and request reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.dates import month_start, utc_date
from civicflow.functions.jsonx import canonical_json, extract_text_fields
from civicflow.functions.text import normalize_address, trim_unicode
from civicflow.operators.clean import (
    STAGING_REQUEST_COLUMNS, business_key_expr, request_fields, staged_request_rows,
    type_request_fields,
)
from civicflow.operators.loads import (
    absent_from, assign_dense_ids, current_max, dedup_insert, one_row_per_key, stamp_lineage,
)
from civicflow.plans.evictions import DEFAULT_RUN_TS, empty
from civicflow.plans.schemas import REQUEST_CORE, REQUEST_STAGING
from civicflow.sources.tables import read_table

# Canonical search text joins these fields in this order with a spaced bar.
CANONICAL_TEXT_FIELDS = ("category", "subcategory", "description", "address", "agency_notes")
CANONICAL_TEXT_SEPARATOR = " | "


def landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "request_landing")


# ------------------------------------------------------------------ operators on frames

def stage_requests(landing_df: DataFrame, existing: DataFrame, run_ts) -> DataFrame:
    """Staging rows to append: readable dates, one per fingerprint absent from ``existing``."""
    rows = staged_request_rows(landing_df).select(*STAGING_REQUEST_COLUMNS)
    new = dedup_insert(rows, existing, "row_hash")
    return stamp_lineage(new, run_ts).select(*REQUEST_STAGING.fieldNames())


def request_quarantine(landing_df: DataFrame, run_ts) -> DataFrame:
    """Landed requests whose opened_date cannot be read."""
    typed = type_request_fields(request_fields(landing_df)).where(~F.col("date_ok"))
    return typed.select("source_file", "row_number", "ingested_at",
                        F.array(F.lit("bad_opened_date")).alias("reasons"),
                        F.lit(run_ts).cast("timestamp").alias("quarantined_at"))


def with_business_key(staging: DataFrame) -> DataFrame:
    return staging.withColumn("business_key", business_key_expr())


def new_request_core_rows(spark: SparkSession, staging: DataFrame, core: DataFrame,
                          run_ts) -> DataFrame:
    """Fact rows to append: one per business key the fact lacks, with dense new ids."""
    keyed = with_business_key(staging)
    fields = [c for c in REQUEST_CORE.fieldNames()
              if c not in ("case_id", "business_key", "source", "ingested_at")]
    versions = one_row_per_key(keyed.select("business_key", *fields, "ingested_at", "row_hash"),
                               "business_key", order=["ingested_at", "row_hash"])
    new = absent_from(versions.drop("ingested_at", "row_hash"), core, "business_key")
    with_ids = assign_dense_ids(spark, new, "business_key", "case_id",
                                start_after=current_max(core, "case_id"))
    return stamp_lineage(with_ids, run_ts, source="staging").select(*REQUEST_CORE.fieldNames())


def canonical_text(df: DataFrame) -> F.Column:
    """Descriptive fields joined by ' | ', NULL written as '' so every slot stays."""
    return F.concat_ws(CANONICAL_TEXT_SEPARATOR,
                       *[F.coalesce(F.col(c), F.lit("")) for c in CANONICAL_TEXT_FIELDS])


def latest_status(landing_df: DataFrame) -> DataFrame:
    """Status of each request id in its most recently landed record."""
    f = landing_df.select("source_file", "row_number", "ingested_at",
                          extract_text_fields("data", ["service_request_id", "status"]).alias("f"))
    f = f.withColumn("service_request_id", trim_unicode("f.service_request_id")) \
         .where(F.col("service_request_id").isNotNull() & (F.col("service_request_id") != ""))
    latest = F.max_by(F.struct(F.col("f.status").alias("status"), "ingested_at"),
                      F.struct("ingested_at", "source_file", "row_number"))
    return f.groupBy("service_request_id").agg(latest.alias("w"), F.count(F.lit(1)).alias("records")) \
        .select("service_request_id", F.col("w.status").alias("status"),
                F.col("w.ingested_at").alias("last_ingested_at"), "records")


def arrival_buckets(landing_df: DataFrame) -> DataFrame:
    """Landed rows per ingest month and arrival-lag bucket (repeats counted)."""
    typed = type_request_fields(request_fields(landing_df))
    lag = F.datediff(utc_date("ingested_at"), F.col("opened_date"))
    bucket = (F.when(F.col("opened_date").isNull(), F.lit("unknown"))
               .when(lag <= 1, F.lit("0-1")).when(lag <= 7, F.lit("2-7"))
               .when(lag <= 30, F.lit("8-30")).otherwise(F.lit("31+")))
    return typed.groupBy(month_start(utc_date("ingested_at")).alias("ingest_month"),
                         bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ jobs over base_dir

def request_staging(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return stage_requests(landing(spark, base_dir), empty(spark, REQUEST_STAGING), run_ts)


def request_staging_load(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Rows the request staging load inserts into an empty staging table."""
    return request_staging(spark, base_dir, run_ts)


def request_address_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct landed address text and its normalised form."""
    addr = landing(spark, base_dir).select(
        extract_text_fields("data", ["address"]).getField("address").alias("address")).distinct()
    return addr.select("address", normalize_address("address").alias("normalized"))


def request_business_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business key of each staged request: its id, else a content hash."""
    return with_business_key(request_staging(spark, base_dir)).select("row_hash", "business_key")


def request_core_load(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Core facts inserted from staging into an empty request fact table."""
    return new_request_core_rows(spark, request_staging(spark, base_dir, run_ts),
                                 empty(spark, REQUEST_CORE), run_ts)


def request_status_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current status per request id, from its most recently landed record."""
    return latest_status(landing(spark, base_dir))


def request_canonical_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical search text of each staged request."""
    s = request_staging(spark, base_dir)
    return s.select("row_hash", canonical_text(s).alias("text"))


def canonical_json_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical compact JSON of every landed request record."""
    return landing(spark, base_dir).select("source_file", "row_number", "ingested_at",
                                           canonical_json("data").alias("canonical"))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed requests by ingest month and by how long after opening they arrived."""
    return arrival_buckets(landing(spark, base_dir))


def district_distinct_addresses_approx(spark: SparkSession, base_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct addresses per district and month (HyperLogLog++ sketches)."""
    s = request_staging(spark, base_dir).where(
        F.col("opened_date").isNotNull() & F.col("address").isNotNull())
    return s.groupBy("district", month_start("opened_date").alias("month")).agg(
        F.approx_count_distinct("address", rsd).alias("addresses"))


# ------------------------------------------------------------------ result SQL
# Unicode white space as an RE2 class (the characters Python's str.isspace accepts).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _address_sql(expr: str) -> str:
    out = f"upper({expr})"
    out = f"regexp_replace({out}, '[.,]', '', 'g')"
    out = f"trim(regexp_replace({out}, '{_WS}+', ' ', 'g'), ' ')"
    for long_form, short_form in (("STREET", "ST"), ("AVENUE", "AVE"), ("BOULEVARD", "BLVD")):
        out = (f"regexp_replace({out}, '(^|[^\\pL\\pN_]){long_form}([^\\pL\\pN_]|$)', "
               f"'\\1{short_form}\\2', 'g')")
    return out


REQUEST_STAGING_CTE = f"""
raw AS (
  SELECT source_file, row_number, ingested_at,
         json_extract_string(data, '$.service_request_id') AS raw_id,
         json_extract_string(data, '$.opened_date') AS raw_opened,
         json_extract_string(data, '$.category') AS category,
         json_extract_string(data, '$.subcategory') AS subcategory,
         json_extract_string(data, '$.description') AS description,
         json_extract_string(data, '$.address') AS raw_address,
         json_extract_string(data, '$.agency_notes') AS agency_notes,
         json_extract_string(data, '$.district') AS raw_district,
         json_extract_string(data, '$.status') AS status
  FROM request_landing),
typed AS (
  SELECT source_file, row_number, ingested_at,
         nullif({_trim_sql('raw_id')}, '') AS service_request_id,
         {_address_sql('raw_address')} AS address,
         CASE WHEN raw_opened IS NULL OR raw_opened = '' THEN NULL
              WHEN regexp_full_match(raw_opened, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?Z?)?')
                THEN CAST(try_strptime(substr(raw_opened, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(raw_opened, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN CAST(try_strptime(raw_opened, '%m/%d/%Y') AS DATE) END AS opened_date,
         (raw_opened IS NULL OR raw_opened = '') AS opened_blank,
         {_trim_sql('category')} AS category, {_trim_sql('subcategory')} AS subcategory,
         {_trim_sql('description')} AS description, {_trim_sql('agency_notes')} AS agency_notes,
         CASE WHEN regexp_full_match(raw_district, '-?[0-9]+') THEN TRY_CAST(raw_district AS INTEGER) END AS district,
         {_trim_sql('status')} AS status
  FROM raw),
readable AS (
  SELECT *, md5(json_object('address', address, 'agency_notes', agency_notes, 'category', category,
                            'description', description, 'district', district, 'opened_date', opened_date,
                            'service_request_id', service_request_id, 'status', status,
                            'subcategory', subcategory)::VARCHAR) AS row_hash
  FROM typed WHERE opened_blank OR opened_date IS NOT NULL),
staging AS (
  SELECT DISTINCT ON (row_hash) service_request_id, address, opened_date, category, subcategory,
         description, agency_notes, district, status, row_hash,
         TIMESTAMPTZ '2025-10-01 00:00:00+00' AS ingested_at
  FROM readable ORDER BY row_hash),
keyed AS (
  SELECT *, coalesce(service_request_id,
                     'h:' || md5(json_object('address', address, 'category', category,
                                             'description', description,
                                             'opened_date', opened_date)::VARCHAR)) AS business_key
  FROM staging)
"""

REQUEST_STAGING_LOAD_SQL = f"WITH {REQUEST_STAGING_CTE} SELECT * FROM staging"

REQUEST_BUSINESS_KEY_SQL = f"WITH {REQUEST_STAGING_CTE} SELECT row_hash, business_key FROM keyed"

REQUEST_ADDRESS_NORMALIZE_SQL = f"""
SELECT address, {_address_sql('address')} AS normalized
FROM (SELECT DISTINCT json_extract_string(data, '$.address') AS address FROM request_landing)"""

REQUEST_CANONICAL_TEXT_SQL = f"""WITH {REQUEST_STAGING_CTE}
SELECT row_hash, concat_ws(' | ', coalesce(category, ''), coalesce(subcategory, ''),
                           coalesce(description, ''), coalesce(address, ''), coalesce(agency_notes, '')) AS text
FROM staging"""

REQUEST_STATUS_LATEST_SQL = f"""
WITH ids AS (
  SELECT {_trim_sql("json_extract_string(data, '$.service_request_id')")} AS service_request_id,
         json_extract_string(data, '$.status') AS status, ingested_at, source_file, row_number
  FROM request_landing)
SELECT service_request_id,
       arg_max(status, (ingested_at, source_file, row_number)) AS status,
       max(ingested_at) AS last_ingested_at, count(*) AS records
FROM ids WHERE service_request_id IS NOT NULL AND service_request_id <> ''
GROUP BY service_request_id"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {REQUEST_STAGING_CTE},
lagged AS (
  SELECT date_trunc('month', CAST(timezone('UTC', ingested_at) AS DATE)) AS ingest_month,
         CAST(timezone('UTC', ingested_at) AS DATE) - opened_date AS lag, opened_date
  FROM typed)
SELECT CAST(ingest_month AS DATE) AS ingest_month,
       CASE WHEN opened_date IS NULL THEN 'unknown' WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7'
            WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       count(*) AS rows
FROM lagged GROUP BY ALL"""


def request_staging_quarantine(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Landed service requests set aside because their opened_date cannot be read."""
    return request_quarantine(landing(spark, base_dir), run_ts)

REQUEST_CORE_LOAD_SQL = f"""WITH {REQUEST_STAGING_CTE}
SELECT row_number() OVER (ORDER BY business_key) AS case_id, business_key, v.*,
       'staging' AS source, TIMESTAMPTZ '2025-10-01 00:00:00+00' AS ingested_at
FROM (SELECT business_key,
             arg_min({{'service_request_id': service_request_id, 'address': address, 'opened_date': opened_date,
                      'category': category, 'subcategory': subcategory, 'description': description,
                      'agency_notes': agency_notes, 'district': district, 'status': status}}, row_hash) AS v
      FROM keyed GROUP BY business_key)"""
