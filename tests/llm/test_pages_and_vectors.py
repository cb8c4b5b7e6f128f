"""URL filter, personal data and nearest neighbours."""

import re

import numpy as np
from pyspark.sql import functions as F

from civicflow.llm.hosts import PAGE_RULES_SQL, judge_urls, page_url_verdicts
from civicflow.llm.neighbours import nearest_neighbours
from civicflow.llm.personal_data import KINDS, find_personal_data
from tests.oracle import duckdb_rows


def test_rules_equal_their_statement(spark, sf001):
    found = {r["page_id"]: r for r in page_url_verdicts(spark, sf001).collect()}
    _, expected = duckdb_rows(sf001, PAGE_RULES_SQL)
    assert len(found) == len(expected)
    for page, host, path, rule, verdict in expected:
        r = found[page]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict or (rule is None and r["verdict"] in ("allow", "block"))


def test_reputation_blocks_bad_hosts_and_their_new_siblings(spark):
    outcomes = [("a.bad.org", True)] * 60 + [("b.bad.org", True)] * 60 + [("good.org", False)] * 200 + [("c.good.org", True)]
    outcomes = spark.createDataFrame(outcomes + [(None, True), ("good.org", None)], "host string, bad boolean")
    urls = ["http://A.bad.org/x?y", "http://new.bad.org", "http://c.good.org/", "http://good.org#a", "nothing", None, "://", "http://u.com/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in judge_urls(pages, outcomes).collect()}
    assert [got[i]["verdict"] for i in range(8)] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "allow"]
    assert got[0]["host"] == "a.bad.org" and got[4]["host"] == got[5]["path"] == "" and got[7]["rule"] == "com/"
    none = judge_urls(pages, outcomes.where("false")).collect()
    assert {r["verdict"] for r in none} == {"allow"}


def test_personal_data(spark):
    # Addresses, numbers and passwords made up for this test.
    card, digits = "4111 1111 1111 1111", "4012888888881881"
    texts = [f"é mail a.b@c-d.example.com_x@y.zz, ip 1.2.3.4.5.6.7.8 or 1.2.3.256 and {card}.", None, "", "1" * 100000,
             "a" * 100000 + "@", f"+1 (234) 555-0100 {digits} call", 'password="hunter2hunter2"', f"+12 345 678 901 and {digits[:-1]}2"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r["id"]: {(KINDS[s["rank"]], (texts[r["id"]] or "")[s["start"]:s["end"]]) for s in r["spans"]} for r in found}
    assert spans[0] == {("email", "a.b@c-d.example.com"), ("email", "_x@y.zz"), ("ip", "1.2.3.4"), ("card", card)} | {
        ("ip", m) for m in re.findall(r"(?<=1\.2\.3\.4)\.?(5\.6\.7\.8)", texts[0])}
    assert not spans[1] and not spans[2] and not spans[3] and not spans[4]
    assert spans[5] == {("phone", "+1 (234) 555-0100"), ("card", digits)}
    assert spans[6] == {("secret", "hunter2hunter2")} and spans[7] == {("phone", "+12 345 678 901")}


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    points[2000:] = points[2000]  # a third of all vectors are one
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (0, points[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("list", F.lit("x"))
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
    assert set(found) == set(range(0, 3000, 20)) and all(len(v) == 10 for v in found.values())
    hits = 0
    for query, ids in found.items():
        scores = np.round(points @ points[query], 9)
        scores[query] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert hits / (10 * len(found)) >= 0.9
    assert nearest_neighbours(vectors.where("false"), F.lit(True)).count() == 0
