"""Type-2 supervisor history and as-of attribution of facts to office holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def build_seat_history(sightings: DataFrame) -> DataFrame:
    """Type-2 intervals [valid_from, valid_to) of who holds each district.

    Sightings without a supervisor are ignored and repeats count once.  Per
    district, in (observed_on, supervisor_id) order, an interval starts at the
    first sighting and at every change of supervisor; it ends where the next
    one starts (open for the last).  The table is one row per weekly sighting,
    so a per-district window stays small.
    """
    s = (sightings.where(F.col("supervisor_id").isNotNull())
         .select("district", "observed_on", "supervisor_id").distinct())
    order = Window.partitionBy("district").orderBy("observed_on", "supervisor_id")
    starts = (s.withColumn("_prev", F.lag("supervisor_id").over(order))
               .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("supervisor_id"))))
    return starts.select(
        "supervisor_id", "district", F.col("observed_on").alias("valid_from"),
        F.lead("observed_on").over(order).alias("valid_to"))


def seat_segments(history: DataFrame) -> DataFrame:
    """Resolve possibly overlapping history into disjoint segments with one holder each.

    Segments run between consecutive interval boundaries of a district.  The
    holder of a segment is the covering interval with the latest valid_from,
    then the lowest supervisor_id.  Work is proportional to the history (a
    small table), so the large fact side later needs no aggregation at all.
    """
    h = history.where(F.col("district").isNotNull() & F.col("valid_from").isNotNull()
                      & F.col("supervisor_id").isNotNull())
    bounds = (h.select("district", F.col("valid_from").alias("seg_start"))
               .unionByName(h.where(F.col("valid_to").isNotNull())
                             .select("district", F.col("valid_to").alias("seg_start")))
               .distinct())
    segs = bounds.withColumn(
        "seg_end", F.lead("seg_start").over(Window.partitionBy("district").orderBy("seg_start")))
    covering = segs.join(h, "district").where(
        (F.col("valid_from") <= F.col("seg_start"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("seg_start"))))
    order = F.struct((-F.unix_date("valid_from")).alias("k1"), F.col("supervisor_id").alias("k2"))
    return covering.groupBy("district", "seg_start", "seg_end").agg(
        F.min_by("supervisor_id", order).alias("supervisor_id"))


def attribute_holder(facts: DataFrame, history: DataFrame, district_col: str, date_col: str,
                     out_col: str = "supervisor_id") -> DataFrame:
    """Add ``out_col``: who held the fact's district on its date (NULL when nobody did).

    The resolved segments are disjoint, so each fact matches at most one of
    them: a broadcast equi-join on district with a range condition, no
    shuffle of the facts and no fact-side aggregation.
    """
    segs = seat_segments(history).select(
        F.col("district").alias("_seg_district"), "seg_start", "seg_end",
        F.col("supervisor_id").alias("_holder"))
    cond = ((F.col(district_col).cast("long") == F.col("_seg_district"))
            & (F.col(date_col) >= F.col("seg_start"))
            & (F.col("seg_end").isNull() | (F.col(date_col) < F.col("seg_end"))))
    joined = facts.join(segs, cond, "left")
    return joined.drop("_seg_district", "seg_start", "seg_end").withColumnRenamed("_holder", out_col)


def enrich_with_dimensions(facts: DataFrame, districts: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Add district name and population, and the supervisor's full name."""
    d = (districts.select(
        F.col("district").cast("long").alias("_d"), F.col("name").alias("district_name"),
        "population"))
    s = (supervisors.select(
        F.col("supervisor_id").alias("_s"), F.col("full_name").alias("supervisor_name")))
    out = facts.join(d, F.col("district").cast("long") == F.col("_d"), "left").drop("_d")
    return out.join(s, F.col("supervisor_id") == F.col("_s"), "left").drop("_s")
