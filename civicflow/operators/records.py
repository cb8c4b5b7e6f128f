"""Field rules for landed flat records: extraction, typing and content fingerprints.

A dataset declares its fields once (name, kind, trimming); the same rules
then drive extraction, typing, the cast check and the fingerprint, so a new
flat-file dataset needs rules, not new operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.dates import parse_date
from civicflow.functions.hashing import json_md5
from civicflow.functions.jsonx import extract_text_fields

LANDING_POSITION = ("source_file", "row_number", "ingested_at")
# An integer as written in a file: optional spaces, optional sign, digits, optional spaces.
INTEGER_TEXT = "^ *[+-]?[0-9]+ *\\z"


@dataclass(frozen=True)
class FieldRule:
    """One field of a flat record.

    kind: ``text`` (kept as text), ``date`` (``yyyy-MM-dd`` or ``M/d/yyyy``)
    or ``int`` (optional spaces and sign around digits).  For dates and
    integers an exactly empty value is NULL and any other unreadable value
    fails the cast check.  ``trim`` strips U+0020 spaces from text at both ends.
    """

    name: str
    kind: str = "text"
    trim: bool = False


def extract_fields(landing: DataFrame, rules: tuple[FieldRule, ...]) -> DataFrame:
    """Raw text of each declared field (exact key names; absent or JSON null gives NULL)."""
    names = [r.name for r in rules]
    fields = extract_text_fields("data", names).alias("f")
    return landing.select(*LANDING_POSITION, fields).select(
        *LANDING_POSITION, *[F.col(f"f.{n}").alias(n) for n in names])


def type_fields(extracted: DataFrame, rules: tuple[FieldRule, ...],
                keep_blank_flags: bool = False) -> DataFrame:
    """Typed fields plus ``cast_ok``; ``keep_blank_flags`` adds ``<name>_blank`` for typed fields."""
    typed_rules = [r for r in rules if r.kind != "text"]
    flagged = extracted.select(
        *LANDING_POSITION, *[r.name for r in rules],
        *[(F.col(r.name).isNull() | (F.col(r.name) == "")).alias(f"{r.name}_blank") for r in typed_rules])
    columns = []
    for r in rules:
        raw = F.col(r.name)
        if r.kind == "text":
            columns.append((F.trim(raw) if r.trim else raw).alias(r.name))
        elif r.kind == "date":
            columns.append(F.when(F.col(f"{r.name}_blank"), F.lit(None).cast("date"))
                           .otherwise(parse_date(raw)).alias(r.name))
        elif r.kind == "int":
            columns.append(F.when(F.col(f"{r.name}_blank"), F.lit(None).cast("int"))
                           .when(raw.rlike(INTEGER_TEXT), F.trim(raw).try_cast("int")).alias(r.name))
        else:
            raise ValueError(f"unknown field kind {r.kind!r}")
    flags = [f"{r.name}_blank" for r in typed_rules]
    typed = flagged.select(*LANDING_POSITION, *columns, *flags)
    ok = F.lit(True)
    for r in typed_rules:
        ok = ok & (F.col(f"{r.name}_blank") | F.col(r.name).isNotNull())
    typed = typed.withColumn("cast_ok", ok)
    return typed if keep_blank_flags else typed.drop(*flags)


def fingerprint(rules: tuple[FieldRule, ...]) -> F.Column:
    """MD5 of the compact JSON of the typed fields, keys sorted by name, NULL as null."""
    return json_md5(**{n: n for n in sorted(r.name for r in rules)})
