"""Schemas of the tables each layer writes."""

from pyspark.sql import types as T

LANDING = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("data", T.StringType()),
    T.StructField("row_hash", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

EVICTION_STAGING = T.StructType([
    T.StructField("case_number", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("reason", T.StringType()),
    T.StructField("district", T.IntegerType()),
    T.StructField("row_hash", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

EVICTION_CORE = T.StructType([
    T.StructField("eviction_id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("reason", T.StringType()),
    T.StructField("district", T.IntegerType()),
    T.StructField("supervisor_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REQUEST_STAGING = T.StructType([
    T.StructField("service_request_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("opened_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("agency_notes", T.StringType()),
    T.StructField("district", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_hash", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REQUEST_CORE = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("business_key", T.StringType()),
    *[f for f in REQUEST_STAGING.fields if f.name not in ("row_hash", "ingested_at")],
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SEARCH_DOCS = T.StructType([
    T.StructField("emb_id", T.LongType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("meta", T.StringType()),
    T.StructField("content_hash", T.StringType()),
])

AUDIT = T.StructType([
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("stage", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("quarantined_at", T.TimestampType()),
])
