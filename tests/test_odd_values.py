"""Values that look right to a careless pattern: line breaks after numbers, signs, tabs."""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from civicflow.functions.dates import parse_date_or_timestamp
from civicflow.operators.accountability import roll_call_entries, verify_receipts
from civicflow.operators.clean import request_fields, type_request_fields
from civicflow.operators.dedup import connected_components
from civicflow.operators.records import INTEGER_TEXT

LANDED = "source_file string, row_number int, data string, ingested_at timestamp"
NOW = dt.datetime(2024, 1, 1)


def test_number_followed_by_a_line_break_is_not_a_number(spark):
    rows = spark.createDataFrame([("5",), (" +5 ",), ("5\n",), ("5 \n",)], "v string")
    assert [r[0] for r in rows.select(F.col("v").rlike(INTEGER_TEXT)).collect()] == [True, True, False, False]


def test_negative_json_district_is_kept(spark):
    rows = [("f", i, json.dumps({"district": d}), NOW) for i, d in enumerate([-3, 7, "7\n", None, "-3", "8"])]
    typed = type_request_fields(request_fields(spark.createDataFrame(rows, LANDED)))
    assert [r["district"] for r in typed.orderBy("row_number").collect()] == [-3, 7, None, None, None, 8]


def test_date_followed_by_a_line_break_is_no_date(spark):
    texts = ["2024-01-05T08:00:00Z", "2024-01-05T08:00:00Z\n", "2024-01-05\n", "1/5/2024\n", "1/5/2024"]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(parse_date_or_timestamp("v")).collect()
    assert [r[0] is not None for r in rows] == [True, False, False, False, True]


def test_vote_padded_with_a_tab_counts(spark):
    record = {"file_no": "1234567", "vote_date": "2024-05-06\t", "supervisor_id": "sup-01", "vote": "aye\t"}
    calls = spark.createDataFrame([("f", 1, json.dumps(record), NOW)], LANDED.replace("data", "record"))
    people = spark.createDataFrame([("sup-01", "A Name")], "supervisor_id string, full_name string")
    row = roll_call_entries(calls, people).first()
    assert (row["vote"], row["vote_date"], row["problem"]) == ("aye", dt.date(2024, 5, 6), None)


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r["component"] for r in connected_components(spark, edges).collect()} == {0}


def test_receipts_are_verified_by_every_byte(spark):
    texts = ['{"a": 1}', '{"a": 1}', '{"a":1}', '{"b": 2} ']
    archive = spark.createDataFrame([(t,) for t in texts], "record string")
    hashed = [hashlib.sha256(t.encode()).hexdigest() for t in ('{"a": 1}', '{"b": 2}')]
    receipts = spark.createDataFrame([("s", "housing", str(i), dt.date(2024, 1, 1), h) for i, h in enumerate(hashed)],
                                     "supervisor_id string, subject string, file_no string, vote_date date, source_hash string")
    found = verify_receipts(receipts, archive).orderBy("file_no").collect()
    assert [(r["copies"], r["verified"]) for r in found] == [(2, True), (0, False)]
