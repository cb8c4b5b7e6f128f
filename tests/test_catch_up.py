"""Incremental runs: the ledger, broken runs, composite keys."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from civicflow.plans import catch_up as C
from civicflow.plans import evictions as E

RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _evictions(spark, rows):
    """Landed case records (month, case, reason, district), made up for the test."""
    return spark.createDataFrame(
        [("f.csv", i, json.dumps({"case_number": case, "filing_date": "2024-01-02", "reason": reason, "district": district}),
          dt.datetime(2024, month, 5)) for i, (month, case, reason, district) in enumerate(rows)],
        "source_file string, row_number int, data string, ingested_at timestamp")


def _ledger(spark, warehouse):
    return {(r.month.month): (r.landing_rows, r.staged_rows, r.core_rows) for r in C.ledger(spark, warehouse).collect()}


ROWS = [(1, "A", "x", "1"), (1, "A", "x", "1"), (1, "B", "x", "12"), (2, "A", "x", "1"), (2, "A", "y", "1"),
        (2, None, "x", "1"), (4, "B", "x", "2"), (4, "C", "x", ""), (4, "D", "x", "bad")]
EXPECTED = {1: (3, 2, 1), 2: (3, 1, 0), 4: (3, 2, 2)}


@pytest.fixture()
def dataset(spark):
    return C.eviction_dataset(spark.createDataFrame([(n, f"District {n}") for n in range(1, 12)], "district long, name string"))


@pytest.mark.parametrize("steps", [[None], [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), None, None]])
def test_ledger_does_not_depend_on_the_number_of_runs(spark, tmp_path, dataset, steps):
    landing = _evictions(spark, ROWS)
    for before in steps:
        C.catch_up(spark, dataset, landing, str(tmp_path), RUN, before)
    assert _ledger(spark, str(tmp_path)) == EXPECTED
    core = C.finished_rows(spark, str(tmp_path), "evictions", dataset.core_table).collect()
    assert {(r.case_number, r.reason, r.district) for r in core} == {("A", "x", 1), ("B", "x", 2), ("C", "x", None)}
    assert sorted(r.eviction_id for r in core) == [1, 2, 3]
    bad = C.finished_rows(spark, str(tmp_path), "evictions", "quarantine/evictions").collect()
    assert [list(r.reasons) for r in bad] == [["bad_district"]]


@pytest.mark.parametrize("broken", ["one_row_per_key", "assign_dense_ids", "append"])
def test_a_broken_run_is_repeated_whole(spark, tmp_path, dataset, monkeypatch, broken):
    landing = _evictions(spark, ROWS)
    C.catch_up(spark, dataset, landing, str(tmp_path), RUN, dt.datetime(2024, 2, 1))

    def fail(*args, **kwargs):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(C, broken, fail)
        with pytest.raises(RuntimeError, match="lost"):
            C.catch_up(spark, dataset, landing, str(tmp_path), RUN)
    assert _ledger(spark, str(tmp_path)) == {1: EXPECTED[1]}
    assert C.catch_up(spark, dataset, landing, str(tmp_path), RUN) == 2
    assert C.catch_up(spark, dataset, landing, str(tmp_path), RUN) == 0
    assert _ledger(spark, str(tmp_path)) == EXPECTED
    assert C.finished_rows(spark, str(tmp_path), "evictions", dataset.core_table).count() == 3


def test_a_loaded_vote_stays_as_it_is(spark, tmp_path):
    def call(month, file_no, vote, supervisor="sup-01", day="2023-05-06"):
        return ("f", 1, json.dumps({"file_no": file_no, "vote_date": day, "supervisor_id": supervisor, "vote": vote}),
                dt.datetime(2024, month, 1))
    calls = spark.createDataFrame([call(1, "1", "aye"), call(2, "1", "no"), call(2, "1", "no", "sup-02"), call(2, "1", "no", day="2023-05-07"),
                                   call(2, "2", "no"), call(3, "2", "aye")],
                                  "source_file string, row_number int, record string, ingested_at timestamp")
    dataset = C.vote_dataset(spark.createDataFrame([("sup-01", "A Name")], "supervisor_id string, full_name string"))
    for before in (dt.datetime(2024, 2, 1), None):
        C.catch_up(spark, dataset, calls, str(tmp_path), RUN, before)
    core = C.finished_rows(spark, str(tmp_path), "votes", dataset.core_table).collect()
    assert {(r.file_no, r.supervisor_id, r.vote_date.day, r.vote) for r in core} == \
        {("1", "sup-01", 6, "aye"), ("1", "sup-02", 6, "no"), ("1", "sup-01", 7, "no"), ("2", "sup-01", 6, "aye")}


def test_catch_up_adds_up_to_a_full_load(spark, sf0001, tmp_path):
    totals = C.dataset_catch_up_runs(spark, sf0001, str(tmp_path)).where("dataset = 'evictions'").agg(
        F.sum("landing_rows"), F.sum("staged_rows"), F.sum("core_rows")).first()
    assert tuple(totals) == (E.landing(spark, sf0001).count(), E.eviction_staging(spark, sf0001).count(),
                             E.eviction_core_facts(spark, sf0001).count())
