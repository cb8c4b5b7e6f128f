"""Streaming restarts, versioned export and manifests on small built inputs."""

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from civicflow.plans.schemas import EVICTION_STAGING
from civicflow.sources.export import current_snapshot, export_snapshot, versions
from civicflow.streaming import jobs as S

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _landing_rows(spark, rows):
    return spark.createDataFrame(rows, "source_file string, row_number int, data string, ingested_at timestamp")


def _ev(case, reason, district="3"):
    return json.dumps({"case_number": case, "address": "1 Main St", "filing_date": "2024-01-15",
                       "reason": reason, "district": district})


def test_eviction_staging_stream_survives_restarts(spark, tmp_path):
    src, sink, bad, ck = (str(tmp_path / n) for n in ("src", "sink", "bad", "ck"))
    rounds = [
        [("f1.csv", 1, _ev("M1", "a"), T0), ("f1.csv", 2, _ev("M2", "b"), T0)],
        [("f1.csv", 1, _ev("M1", "a"), T0 + dt.timedelta(days=1)),        # replayed file
         ("f2.csv", 1, _ev("M1", "c"), T0 + dt.timedelta(days=2)),        # amendment
         ("f2.csv", 2, _ev("M3", "d", "x"), T0 + dt.timedelta(days=2))],  # bad district
        [("f3.csv", 1, _ev("M2", "b"), T0 + dt.timedelta(days=90))],      # very late repeat
    ]
    def run():
        for query in S.start_eviction_staging_stream(spark, src, sink, bad, ck):
            query.awaitTermination()
    for batch in rounds:
        _landing_rows(spark, batch).write.mode("append").parquet(src)
        run()
    staged = spark.read.schema(EVICTION_STAGING).parquet(sink)
    assert staged.count() == 3
    assert sorted((r.case_number, r.reason) for r in staged.collect()) == [("M1", "a"), ("M1", "c"), ("M2", "b")]
    quarantined = spark.read.parquet(bad).count()
    assert quarantined == 1
    run()
    assert spark.read.schema(EVICTION_STAGING).parquet(sink).count() == 3


def test_json_stream_lands_each_file_once(spark, tmp_path):
    watch, sink, bad, ck = (str(tmp_path / n) for n in ("watch", "sink", "bad", "ck"))
    os.makedirs(watch)
    with open(os.path.join(watch, "r1.json"), "w") as fh:
        fh.write('{"service_request_id": "1", "status": "Open"}\n{"b": 1}\nnot json\n')
    S.start_json_landing_stream(spark, watch, sink, bad, ck).awaitTermination()
    S.start_json_landing_stream(spark, watch, sink, bad, ck).awaitTermination()
    with open(os.path.join(watch, "r2.json"), "w") as fh:
        fh.write('{"A": " x "}\n')
    S.start_json_landing_stream(spark, watch, sink, bad, ck).awaitTermination()
    landed = S.read_batches(spark, sink, S.LANDED).drop("batch_id")
    got = sorted((r.source_file, r.row_number) for r in landed.collect())
    assert got == [("r1.json", 1), ("r1.json", 2), ("r2.json", 1)]
    x = landed.where("source_file = 'r2.json'").first()
    assert x.row_hash == hashlib.sha256(b'{"a":"x"}').hexdigest()
    assert [(r.source_file, r.row_number) for r in spark.read.parquet(bad).collect()] == [("r1.json", 3)]


def test_first_arrival_stream_keeps_earliest(spark, tmp_path):
    src, sink, ck = (str(tmp_path / n) for n in ("src", "sink", "ck"))
    rec = '{"service_request_id": "7", "status": "Open"}'
    rounds = [[("b.json", 2, rec, T0), ("a.json", 5, rec, T0), ("a.json", 6, '{"x": 1}', T0)],
              [("c.json", 1, ' ' + rec, T0 + dt.timedelta(days=200))]]
    for batch in rounds:
        _landing_rows(spark, batch).write.mode("append").parquet(src)
        S.start_first_arrival_stream(spark, src, sink, ck).awaitTermination()
    out = spark.read.schema(S.FIRST_ARRIVAL).parquet(sink)
    assert out.count() == 2
    first = out.where(F.col("row_number") == 5).collect()
    assert len(first) == 1 and first[0].source_file == "a.json"


def test_first_arrival_stream_keeps_its_state_without_a_call_per_record(spark, tmp_path):
    src, sink, ck = (str(tmp_path / n) for n in ("src", "sink", "ck"))
    for _ in range(2):
        _landing_rows(spark, [("a.json", i, json.dumps({"n": i}), T0) for i in range(50)]).write.mode("append").parquet(src)
        query = S.start_first_arrival_stream(spark, src, sink, ck)
        query.awaitTermination()
        assert [o.operatorName for o in query.lastProgress.stateOperators] == ["stateStoreSave"]
    assert S.read_batches(spark, sink, S.FIRST_ARRIVAL).count() == 50


def test_daily_counts_stream_counts_late_rows_once(spark, tmp_path):
    src, sink, ck = (str(tmp_path / n) for n in ("src", "sink", "ck"))
    r1 = json.dumps({"service_request_id": "1", "opened_date": "2024-01-05", "district": 3})
    r2 = json.dumps({"service_request_id": "2", "opened_date": "1/5/2024", "district": "3"})
    rounds = [[("a", 1, r1, T0)], [("b", 1, r2, T0 + dt.timedelta(days=120)), ("c", 1, r1, T0 + dt.timedelta(days=130))]]
    for batch in rounds:
        _landing_rows(spark, batch).write.mode("append").parquet(src)
        S.start_daily_district_counts(spark, src, sink, ck).awaitTermination()
    got = [tuple(r) for r in S.latest_batch(spark, sink, S.COUNTS).collect()]
    assert got == [(3, dt.date(2024, 1, 5), 2)]


def test_export_versions_and_failed_export(spark, tmp_path):
    root = str(tmp_path / "export")
    view = spark.createDataFrame([("M1", 3)], "case_number string, district int")
    assert current_snapshot(spark, root) is None
    assert export_snapshot(spark, view, root, "v_evictions_report", True, T0)
    assert not export_snapshot(spark, view, root, "v_evictions_report", False, T0)
    rows = versions(spark, root).collect()
    assert [(r.source_view, r.row_count) for r in rows] == [("v_evictions_report", 1)]
    broken = spark.createDataFrame([("x",)], "v string").select(F.raise_error(F.lit("boom")).alias("v"))
    with pytest.raises(Exception):
        export_snapshot(spark, broken, root, "v_evictions_report", True, T0 + dt.timedelta(days=1))
    assert versions(spark, root).count() == 1
    assert current_snapshot(spark, root).count() == 1
