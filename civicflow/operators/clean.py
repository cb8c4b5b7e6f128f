"""Typing and cleaning of landed eviction and service-request records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.dates import parse_date_or_timestamp
from civicflow.functions.hashing import json_md5
from civicflow.functions.jsonx import extract_text_fields
from civicflow.functions.text import normalize_address, trim_unicode

from civicflow.operators.records import (
    LANDING_POSITION, FieldRule, extract_fields, fingerprint, type_fields,
)

# Eviction notice fields: the case number is kept exactly, address and reason
# lose surrounding spaces, the filing date and district are typed.
EVICTION_RULES = (FieldRule("case_number"), FieldRule("address", trim=True),
                  FieldRule("filing_date", "date"), FieldRule("reason", trim=True),
                  FieldRule("district", "int"))
EVICTION_FIELDS = tuple(r.name for r in EVICTION_RULES)
STAGING_EVICTION_COLUMNS = (*EVICTION_FIELDS, "row_hash")

REQUEST_FIELDS = ("service_request_id", "opened_date", "category", "subcategory", "description",
                  "address", "agency_notes", "district", "status")
STAGING_REQUEST_COLUMNS = ("service_request_id", "address", "opened_date", "category",
                           "subcategory", "description", "agency_notes", "district", "status",
                           "row_hash")


def extract_eviction_fields(landing: DataFrame) -> DataFrame:
    """The five eviction fields of each landed record as raw text (exact key names)."""
    return extract_fields(landing, EVICTION_RULES)


def type_eviction_fields(extracted: DataFrame, keep_blank_flags: bool = False) -> DataFrame:
    """Trim address and reason (U+0020 only), cast date and district, flag failed casts.

    ``case_number`` is kept exactly.  An exactly empty date or district is
    NULL; any other text that is not a date or an integer is NULL with
    ``cast_ok`` false.  ``keep_blank_flags`` adds ``filing_date_blank`` and
    ``district_blank`` (the raw value was NULL or '').
    """
    return type_fields(extracted, EVICTION_RULES, keep_blank_flags)


def typed_evictions(landing: DataFrame, keep_blank_flags: bool = False) -> DataFrame:
    """Typed eviction rows of a landing frame (one per landed row)."""
    return type_eviction_fields(extract_eviction_fields(landing), keep_blank_flags)


def require_key(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows whose business key is NULL; an empty key passes."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def eviction_fingerprint() -> F.Column:
    """MD5 of the compact JSON of the five typed fields in key order."""
    return fingerprint(EVICTION_RULES)


def staged_eviction_rows(landing: DataFrame) -> DataFrame:
    """Keyed, castable typed rows with their fingerprint (repeats kept)."""
    typed = require_key(typed_evictions(landing), "case_number").filter("cast_ok")
    return typed.withColumn("row_hash", eviction_fingerprint())


# --------------------------------------------------------------------------- requests

def request_fields(landing: DataFrame) -> DataFrame:
    """Raw text of the service-request fields of each landed JSON record.

    A district may be negative as a JSON number only; such a text is no district.
    """
    fields = extract_text_fields("data", REQUEST_FIELDS).alias("f")
    signed_text = F.col("f.district").startswith("-") & (
        F.schema_of_variant(F.try_variant_get(F.try_parse_json("data"), "$.district", "variant")) == "STRING")
    district = F.when(~F.coalesce(signed_text, F.lit(False)), F.col("f.district"))
    return landing.select(*LANDING_POSITION, "data", fields).select(
        *LANDING_POSITION, *[(district if n == "district" else F.col(f"f.{n}")).alias(n) for n in REQUEST_FIELDS])


def type_request_fields(raw: DataFrame) -> DataFrame:
    """Trim, normalise and type request fields; ``date_ok`` is false for unreadable dates."""
    sr_id = trim_unicode("service_request_id")
    opened_raw = F.col("opened_date")
    opened_blank = opened_raw.isNull() | (opened_raw == "")
    opened = F.when(opened_blank, F.lit(None).cast("date")).otherwise(parse_date_or_timestamp(opened_raw))
    district = F.when(F.col("district").rlike("^-?[0-9]+\\z"), F.col("district").try_cast("int"))
    return raw.select(
        *LANDING_POSITION,
        F.when(sr_id == "", F.lit(None)).otherwise(sr_id).alias("service_request_id"),
        normalize_address("address").alias("address"),
        opened.alias("opened_date"),
        trim_unicode("category").alias("category"),
        trim_unicode("subcategory").alias("subcategory"),
        trim_unicode("description").alias("description"),
        trim_unicode("agency_notes").alias("agency_notes"),
        district.alias("district"),
        trim_unicode("status").alias("status"),
        (opened_blank | opened.isNotNull()).alias("date_ok"))


def request_fingerprint() -> F.Column:
    """MD5 of compact JSON of the nine staged fields, keys sorted."""
    return json_md5(address="address", agency_notes="agency_notes", category="category",
                    description="description", district="district", opened_date="opened_date",
                    service_request_id="service_request_id", status="status",
                    subcategory="subcategory")


def staged_request_rows(landing: DataFrame) -> DataFrame:
    """Typed request rows with readable dates and their fingerprint (repeats kept)."""
    typed = type_request_fields(request_fields(landing)).filter("date_ok")
    return typed.withColumn("row_hash", request_fingerprint())


def business_key_expr() -> F.Column:
    """The request id when present, else ``h:`` and an MD5 of address, category,
    description and opened date, so a fallback never equals a real id."""
    fallback = F.concat(F.lit("h:"), json_md5(address="address", category="category",
                                              description="description",
                                              opened_date="opened_date"))
    return F.coalesce(F.col("service_request_id"), fallback)
