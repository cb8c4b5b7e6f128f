"""Data-quality counts and declared-constraint checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def count_missing_refs(df: DataFrame, column: str, dim: DataFrame, dim_column: str,
                       cast: str | None = None) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``column`` has no equal ``dim_column`` (rows, not values)."""
    keys = dim.select(F.col(dim_column).alias("_ref")).where("_ref IS NOT NULL").distinct()
    if cast:
        keys = keys.select(F.col("_ref").cast(cast).alias("_ref"))
    probe = df.where(F.col(column).isNotNull())
    return probe.join(keys, probe[column] == F.col("_ref"), "left_anti")


def flag_known(df: DataFrame, column: str, dim: DataFrame, dim_column: str,
               cast: str | None = None, flag: str = "_known") -> DataFrame:
    """Left-join a size-checked set of dimension keys; ``flag`` is true where the key is known."""
    keys = dim.select(F.col(dim_column).alias("_ref")).where("_ref IS NOT NULL").distinct()
    if cast:
        keys = keys.select(F.col("_ref").cast(cast).alias("_ref")).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    return df.join(keys, df[column] == F.col("_ref"), "left").drop("_ref") \
             .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def null_and_orphan_counts(staging: DataFrame, districts: DataFrame) -> DataFrame:
    """One row, one pass: NULL business keys and rows whose district the dimension lacks."""
    flagged = flag_known(staging, "district", districts, "district", "int")
    return flagged.agg(
        F.count_if(F.col("case_number").isNull()).alias("null_case_numbers"),
        F.count_if(F.col("district").isNotNull() & ~F.col("_known")).alias("missing_district_refs"))


def duplicate_key_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows whose key has a NULL part or occurs more than once, counted as one rule."""
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    bad_groups = counted.where((F.col("_n") > 1) | null_part)
    return bad_groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")) \
                     .select(F.lit(name).alias("rule"), "violations")


def rule_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("rule"), "violations")


def constraint_violations(supervisors: DataFrame, seats: DataFrame, districts: DataFrame,
                          sightings: DataFrame, vectors: DataFrame, dim: int = 64) -> DataFrame:
    """One row per declared rule with the number of offending rows (0 when clean)."""
    rules = [
        duplicate_key_rows(supervisors, ["supervisor_id"], "supervisor_pk"),
        rule_count(supervisors.where(F.col("full_name").isNull()), "supervisor_name_not_null"),
        duplicate_key_rows(seats, ["supervisor_id", "valid_from"], "seat_history_pk"),
        rule_count(count_missing_refs(seats, "district", districts, "district"), "seat_district_fk"),
        rule_count(count_missing_refs(supervisors, "district", districts, "district"),
                   "supervisor_district_fk"),
        rule_count(count_missing_refs(sightings, "supervisor_id", supervisors, "supervisor_id"),
                   "sighting_supervisor_fk"),
        duplicate_key_rows(vectors, ["emb_id"], "vector_pk"),
        rule_count(vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") != dim)),
                   "vector_length"),
    ]
    return reduce(DataFrame.unionByName, rules)
