"""Keyed loads, dense ids and as-of attribution on small built tables."""

import datetime as dt

from pyspark.sql import functions as F

from civicflow.operators.history import attribute_holder, build_seat_history
from civicflow.operators.loads import assign_dense_ids, dedup_insert
from civicflow.plans.evictions import seed_districts

D = dt.date


def test_dense_ids_ignore_partitioning(spark):
    keys = ["", " M2", "M1", "M10", "M2", "é", "Z", "a"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    for parts in (1, 3, 7):
        got = assign_dense_ids(spark, df.repartition(parts), "k", "id", start_after=10, partitions=parts)
        ordered = [r.k for r in got.orderBy("id").collect()]
        assert ordered == sorted(keys)
        assert sorted(r.id for r in got.collect()) == list(range(11, 19))


def test_dedup_insert_twice_inserts_nothing(spark):
    batch = spark.createDataFrame([("h1", 1), ("h1", 1), ("h2", 2), ("h3", 3)], "row_hash string, v int")
    target = spark.createDataFrame([("h3", 3)], "row_hash string, v int")
    new = dedup_insert(batch, target, "row_hash")
    assert sorted(r.row_hash for r in new.collect()) == ["h1", "h2"]
    assert dedup_insert(batch, target.unionByName(new), "row_hash").count() == 0


def test_seed_twice_equals_once(spark):
    dim = spark.createDataFrame([(3, "Mission", 100, None)], "district long, name string, population int, demographics string")
    once = seed_districts(spark, dim)
    twice = seed_districts(spark, once)
    assert once.count() == twice.count() == 11
    assert once.where("district = 3").first().name == "Mission"


def test_seat_history_from_sightings(spark):
    rows = [(D(2020, 1, 1), 1, "s1", "f1"), (D(2020, 1, 1), 1, "s1", "f2"), (D(2020, 1, 8), 1, "s1", "f1"),
            (D(2020, 1, 15), 1, "s2", "f1"), (D(2020, 1, 22), 1, None, "f1"), (D(2020, 1, 29), 1, "s1", "f1")]
    df = spark.createDataFrame(rows, "observed_on date, district long, supervisor_id string, source_file string")
    got = [tuple(r) for r in build_seat_history(df).orderBy("valid_from").collect()]
    assert got == [("s1", 1, D(2020, 1, 1), D(2020, 1, 15)), ("s2", 1, D(2020, 1, 15), D(2020, 1, 29)),
                   ("s1", 1, D(2020, 1, 29), None)]


def test_asof_boundaries_overlaps_and_gaps(spark):
    hist = spark.createDataFrame([
        ("a", 1, D(2020, 1, 1), D(2020, 3, 1)),
        ("b", 1, D(2020, 2, 25), D(2020, 6, 1)),   # overlaps a: the later start wins
        ("c", 1, D(2020, 7, 1), None),              # gap in June
        ("d", 2, D(2020, 1, 1), D(2020, 2, 1)),
        ("e", 2, D(2020, 1, 1), D(2020, 2, 1)),     # tie: the lower id wins
    ], "supervisor_id string, district long, valid_from date, valid_to date")
    facts = spark.createDataFrame([
        ("f1", 1, D(2020, 2, 1)), ("f2", 1, D(2020, 2, 26)), ("f3", 1, D(2020, 6, 1)), ("f4", 1, D(2020, 6, 15)),
        ("f5", 1, D(2021, 1, 1)), ("f6", 2, D(2020, 1, 31)), ("f7", 2, D(2020, 2, 1)), ("f8", None, D(2020, 2, 1)),
        ("f9", 1, None)], "case_number string, district int, filing_date date")
    got = {r.case_number: r.supervisor_id for r in
           attribute_holder(facts, hist, "district", "filing_date").collect()}
    assert got == {"f1": "a", "f2": "b", "f3": None, "f4": None, "f5": "c", "f6": "d", "f7": None,
                   "f8": None, "f9": None}


def test_supervisor_placeholders_only_when_absent(spark):
    from civicflow.plans.evictions import seed_supervisors
    sups = spark.createDataFrame([("sup-01", "Corvin Farrowmere", 1, None, None, None)],
                                 "supervisor_id string, full_name string, district long, party string, "
                                 "start_date date, end_date date")
    seeded = {r.supervisor_id: r.full_name for r in seed_supervisors(spark, sups).collect()}
    assert seeded["sup-01"] == "Corvin Farrowmere" and set(seeded) == {"sup-01", "sup-02"}
    assert seed_supervisors(spark, seed_supervisors(spark, sups)).count() == 2


def test_quarantine_split_tables_partition_the_input(spark, tmp_path):
    from civicflow.plans.evictions import quarantine_split, write_quarantine_split
    import json
    rows = [(f"f{i}.csv", 1, json.dumps(d), dt.datetime(2024, 1, 1)) for i, d in enumerate([
        {"case_number": "M1", "filing_date": "2024-01-01", "district": "3"},
        {"case_number": "M2", "filing_date": "2024-02-30", "district": "x"},
        {"Case_Number": "M3", "district": "12"},
        {"case_number": "", "filing_date": "", "district": ""}])]
    landing = spark.createDataFrame(rows, "source_file string, row_number int, data string, ingested_at timestamp")
    districts = spark.createDataFrame([(n,) for n in range(1, 12)], "district long")
    split = quarantine_split(landing, districts)
    got = {r.source_file: (r.accepted, list(r.reasons)) for r in split.collect()}
    assert got == {"f0.csv": (True, []), "f1.csv": (False, ["bad_date", "bad_district"]),
                   "f2.csv": (False, ["null_key", "unknown_district"]), "f3.csv": (True, [])}
    write_quarantine_split(split, str(tmp_path / "ok"), str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "ok")).count() + spark.read.parquet(str(tmp_path / "bad")).count() == 4


def test_flashpoints_need_receipts_of_all_three_tiers(spark):
    from civicflow.plans.accountability import flashpoints
    rows = [("a", "housing", "behavior", "h1"), ("a", "housing", "contradiction", "h2"), ("a", "housing", "outcome", "h3"),
            ("a", "parks", "behavior", "h1"), ("a", "parks", "contradiction", "h2"),
            ("b", "housing", "outcome", "h3"), ("b", "housing", "outcome", "h4")]
    receipts = spark.createDataFrame(rows, "supervisor_id string, subject string, tier string, source_hash string") \
        .selectExpr("*", "DATE'2024-01-01' AS event_date")
    found = flashpoints(receipts).collect()
    assert [(r["supervisor_id"], r["subject"], r["receipts"], r["sources"]) for r in found] == [("a", "housing", 3, 3)]
