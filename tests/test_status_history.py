"""Histories kept by loads in any order, against a plain reading of all records at once."""

import itertools
import json
from datetime import datetime, timedelta, timezone

from civicflow.plans.status_history import load_statuses, request_status_history, status_intervals, status_records, stored_history
from civicflow.plans.requests import landing
from civicflow.session import scratch_path

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "source_file string, row_number int, ingested_at timestamp, data string"


def record(day, status, request="7", file="a", row=1, note=""):
    """A landed record made up for the test."""
    return (file, row, START + timedelta(days=day), json.dumps({"service_request_id": request, "status": status, "n": note}))


def expected(rows):
    first = {}
    for row in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        first.setdefault(row[3], row)
    moments = {}
    for file, number, at, data in sorted(first.values(), key=lambda r: (r[2], r[0], r[1])):
        fields = json.loads(data)
        if (fields["service_request_id"] or "").strip():
            moments.setdefault(fields["service_request_id"].strip(), {})[at] = fields["status"]
    out = set()
    for request, statuses in moments.items():
        runs = [(next(g)[0], s) for s, g in itertools.groupby(sorted(statuses.items()), key=lambda m: m[1])]
        for (start, status), (end, _) in zip(runs, runs[1:] + [(None, None)]):
            out.add((request, status, start.timestamp(), end and end.timestamp()))
    return out


def found(history):
    rows = [(r[0], r[1], r[2].timestamp(), r[3] and r[3].timestamp()) for r in history.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


ROWS = [record(0, "Open"), record(9, "Closed", note="x"), record(4, "Closed"), record(6, "Open", note="again"),
        record(2, "Closed"),                      # lands again on day 4
        record(9, None, file="b", note="y"),      # the later file of a moment counts
        record(3, "Open", " 8 "), record(1, "Open", "8", note="z"), record(5, None, None), record(5, "Open", " ")]


def test_any_order_of_loads_gives_the_same_history(spark):
    for order in (ROWS[:5], ROWS[5:]), (ROWS[5:], ROWS[:5]), (ROWS[1::2], ROWS[::2], ROWS[1::2]):
        warehouse = scratch_path(spark, "history")
        for rows in order:
            load_statuses(spark, spark.createDataFrame(rows, SCHEMA), warehouse)
        assert found(stored_history(spark, warehouse)) == expected(ROWS)


def test_empty_and_broken_loads_change_nothing(spark):
    warehouse = scratch_path(spark, "history")
    load_statuses(spark, spark.createDataFrame([], SCHEMA), warehouse)
    assert stored_history(spark, warehouse).count() == 0
    late = status_records(spark.createDataFrame(ROWS[:2], SCHEMA))
    late.write.parquet(f"{warehouse}/records/load=1/attempt-broken")  # as if the load had ended here
    load_statuses(spark, spark.createDataFrame(ROWS, SCHEMA), warehouse)
    assert found(stored_history(spark, warehouse)) == expected(ROWS)


def test_two_loads_equal_one_reading_of_all_records(spark, sf001):
    whole = status_intervals(status_records(landing(spark, sf001)))
    assert found(request_status_history(spark, sf001)) == found(whole) != set()
