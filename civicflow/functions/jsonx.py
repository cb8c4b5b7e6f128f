"""JSON helpers: field extraction, canonical text and stable record hashes."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.text import trim_unicode


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_fields_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def extract_text_fields(c, names) -> Column:
    """Parse a JSON object once and return the named top-level fields as text.

    Keys match exactly (case-sensitive); an absent key or JSON null gives
    NULL; a number keeps its JSON text.
    """
    return F.from_json(_col(c), text_fields_schema(names))


def canonical_json(c) -> Column:
    """Compact JSON with keys sorted by code point at every depth, arrays in order.

    Parsing to a variant sorts object keys, keeps strings as they are, writes
    non-ASCII unescaped and numbers in their shortest exact form.  Text that
    is not JSON gives NULL.
    """
    return F.to_json(F.try_parse_json(_col(c)))


def flat_record_hash(c) -> Column:
    """SHA-256 of a flat JSON object of text values, independent of key order and case.

    Keys are lower-cased and sorted by code point, values trimmed of Unicode
    white space, NULL kept; the compact JSON is hashed as UTF-8.  Runs on the
    JVM; use :func:`nested_record_hash` for objects with nested values.
    """
    entries = F.map_entries(F.from_json(_col(c), T.MapType(T.StringType(), T.StringType())))
    normalized = F.array_sort(F.transform(
        entries,
        lambda e: F.struct(F.lower(e["key"]).alias("key"), trim_unicode(e["value"]).alias("value"))))
    # Keys that collide after lower-casing keep one entry (the greatest value).  A
    # single fold over the sorted entries; the array itself is evaluated once.
    unique = F.aggregate(
        normalized, F.array().cast(normalized_type()),
        lambda acc, e: F.when((F.size(acc) > 0) & (F.element_at(acc, -1)["key"] == e["key"]),
                              F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(e)))
                        .otherwise(F.concat(acc, F.array(e))))
    return F.sha2(F.to_json(F.map_from_entries(unique)), 256)


def normalized_type() -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField("key", T.StringType(), True),
                                     T.StructField("value", T.StringType(), True)]))


def _normalize_value(value):
    if isinstance(value, dict):
        lowered = {}
        for key, item in value.items():
            lowered[key.lower()] = _normalize_value(item)
        return {key: lowered[key] for key in sorted(lowered)}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, str):
        return value.strip()
    return value


def normalized_json_text(text: str | None) -> str | None:
    """Compact JSON of ``text`` with keys lower-cased and sorted at every depth and
    strings trimmed; None when ``text`` is not JSON."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return json.dumps(_normalize_value(value), ensure_ascii=False, separators=(",", ":"))


def _sha256_hex(text: str | None) -> str | None:
    if text is None:
        return None
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@F.pandas_udf(T.StringType())
def nested_record_hash(texts: pd.Series) -> pd.Series:
    """SHA-256 of normalised JSON for records of any shape (Arrow-batched helper)."""
    return texts.map(lambda t: _sha256_hex(normalized_json_text(t)))


@F.pandas_udf(T.BooleanType())
def is_json_object(texts: pd.Series) -> pd.Series:
    """True when the text parses as a JSON object."""
    def check(t):
        if t is None:
            return False
        try:
            return isinstance(json.loads(t), dict)
        except ValueError:
            return False
    return texts.map(check)
