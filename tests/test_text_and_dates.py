"""Address normalisation, tokens, trimming and strict dates."""

import datetime as dt

from civicflow.functions.dates import parse_date, parse_date_or_timestamp
from civicflow.functions.text import normalize_address, tokens, trim_unicode


def test_address_normalisation_laws(spark):
    rows = [("600 Harbor Loop",), ("  600  harbor loop. ",), ("600 Harbor Lp",), ("12 Main Street, Apt 3",),
            ("1 STREETS Ave",), ("",), (None,)]
    df = spark.createDataFrame(rows, "a string").select("a", normalize_address("a").alias("n"))
    got = {r.a: r.n for r in df.collect()}
    assert got["600 Harbor Loop"] == got["  600  harbor loop. "] == "600 HARBOR LOOP"
    assert got["600 Harbor Lp"] == "600 HARBOR LP"
    assert got["12 Main Street, Apt 3"] == "12 MAIN ST APT 3"
    assert got["1 STREETS Ave"] == "1 STREETS AVE"
    assert got[""] == "" and got[None] is None
    twice = df.select(normalize_address("n").alias("m"), "n").collect()
    assert all(r.m == r.n for r in twice)


def test_tokens_and_trim(spark):
    df = spark.createDataFrame([("Ab-c, DÉF 42x\t路灯坏了", "  x \t")], "t string, s string")
    row = df.select(tokens("t").alias("k"), trim_unicode("s").alias("s")).first()
    assert row.k == ["ab", "c", "déf", "42x", "路灯坏了"]
    assert row.s == "x"


def test_strict_dates(spark):
    vals = ["2024-01-15", "1/2/2024", "01/02/2024", "2024-02-30", "not-a-date", "2024", "2024-1-5", "",
            "2024-03-01T10:00:00Z", "2024-03-01T10:00:00.000Z", "N/A", "2024-13-45"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: (r.a, r.b) for r in df.select("v", parse_date("v").alias("a"),
                                                parse_date_or_timestamp("v").alias("b")).collect()}
    assert got["2024-01-15"][0] == dt.date(2024, 1, 15)
    assert got["1/2/2024"][0] == got["01/02/2024"][0] == dt.date(2024, 1, 2)
    for bad in ("2024-02-30", "not-a-date", "2024", "2024-1-5", "", "N/A", "2024-13-45"):
        assert got[bad] == (None, None), bad
    assert got["2024-03-01T10:00:00Z"] == (None, dt.date(2024, 3, 1))
    assert got["2024-03-01T10:00:00.000Z"][1] == dt.date(2024, 3, 1)
