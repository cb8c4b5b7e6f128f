"""Search scores and duplicate tiers against brute-force versions on small built rows."""

import datetime as dt
import itertools
import json
import random
import re

import numpy as np
import pytest

from civicflow.functions.encoders import hashed_vector
from civicflow.operators import dedup as D


def brute_cover_density(tokens, terms):
    """Cover density as defined: for each position q holding a term, p = least of each term's
    latest position <= q; keep the smallest q per p; add 0.1 / (1 + non-terms in [p, q])."""
    covers = {}
    for q in range(1, len(tokens) + 1):
        if tokens[q - 1] not in terms:
            continue
        latest = []
        for t in terms:
            seen = [i for i in range(1, q + 1) if tokens[i - 1] == t]
            if not seen:
                break
            latest.append(seen[-1])
        else:
            p = min(latest)
            covers.setdefault(p, q)
    return sum(0.1 / (1 + sum(1 for i in range(p, q + 1) if tokens[i - 1] not in terms))
               for p, q in covers.items())


def _random_corpus(spark, n=300, dim=8, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        v = rng.normal(size=dim).astype(np.float32)
        if i % 50 == 0:
            v = np.zeros(dim, dtype=np.float32)
        rows.append((i + 1, None if i % 37 == 0 else [float(x) for x in v]))
    docs = spark.createDataFrame(rows, "emb_id long, embedding array<float>")
    q = [(j, [float(x) for x in rng.normal(size=dim)]) for j in range(5)] + [(99, None)]
    return docs, spark.createDataFrame(q, "query_id long, embedding array<float>")


def test_calibrated_search_reaches_the_wanted_recall(spark, sf001):
    from civicflow.plans import search as SP
    near = lambda rows: {(r.query_id, r.emb_id): r.cos for r in rows.collect()}
    exact, found = near(SP.cosine_topk(spark, sf001)), near(SP.ivf_stored_lists_search(spark, sf001))
    shares = {}
    for query, doc in exact:
        shares.setdefault(query, []).append((query, doc) in found)
    assert np.mean([np.mean(s) for s in shares.values()]) >= 0.9
    assert all(found[pair] == exact[pair] for pair in found.keys() & exact.keys())


def test_near_duplicates_window_and_threshold(spark):
    v = [1.0, 0.0, 0.0]
    close = [1.0, 0.1, 0.0]      # cosine 0.995
    far = [1.0, 0.5, 0.0]        # cosine 0.894
    base = dt.date(2024, 1, 10)
    rows = [(1, "1 MAIN ST", base, v), (2, "1 MAIN ST", base + dt.timedelta(days=3), close),
            (3, "1 MAIN ST", base + dt.timedelta(days=7), close), (4, "1 MAIN ST", base, far),
            (5, "2 OAK ST", base, v), (6, None, base, v), (7, "1 MAIN ST", base + dt.timedelta(days=11), close)]
    df = spark.createDataFrame(rows, "emb_id long, address string, opened_date date, embedding array<float>")
    got = {r.emb_id: r.duplicate_of for r in D.near_duplicates(df).collect()}
    assert got == {2: 1}


def test_one_edit_blocking_matches_brute_force(spark):
    rng = random.Random(11)
    ids = sorted({"".join(rng.choice("0123X") for _ in range(rng.randint(2, 4))) for _ in range(80)})
    rows = [(i, "A", dt.date(2024, 1, 1)) for i in ids]
    df = spark.createDataFrame(rows, "service_request_id string, address string, opened_date date")
    got = {(r.id_a, r.id_b) for r in D.glitch_id_pairs(df).collect()}

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]
    expected = {(a, b) for a, b in itertools.combinations(ids, 2) if lev(a, b) == 1}
    assert got == expected


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(45)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in D.connected_components(spark, df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    expected = {}
    for n in nodes:
        members = [m for m in nodes if find(m) == find(n)]
        expected[n] = min(members)
    assert got == expected


def test_ivf_centroids_are_a_fixed_point(spark, sf001):
    from civicflow.plans import search as SP
    table = SP.ivf_centroid_training(spark, sf001).orderBy("list_id").collect()
    centers = np.array([r.centroid for r in table])
    pts = np.array([r.embedding for r in SP.corpus(spark, sf001).collect()
                    if r.embedding is not None and any(r.embedding)], dtype=np.float64)
    pts /= np.linalg.norm(pts, axis=1, keepdims=True)
    assign = np.argmax(pts @ centers.T, axis=1)
    assert [r.list_id for r in table] == list(range(len(table))) and len(table) == 100
    assert (np.bincount(assign, minlength=len(table)) == [r.members for r in table]).all()
    for list_id in range(len(table)):
        mean = pts[assign == list_id].mean(axis=0)
        assert np.abs(mean / np.linalg.norm(mean) - centers[list_id]).max() < 1e-4


def test_approximate_distinct_addresses_within_bound(spark, sf001):
    from pyspark.sql import functions as F
    from civicflow.plans import requests as R
    staged = R.request_staging(spark, sf001).where("opened_date IS NOT NULL AND address IS NOT NULL")
    exact = {(r.district, r.month): r.e for r in staged.groupBy(
        "district", F.trunc("opened_date", "month").alias("month")).agg(F.countDistinct("address").alias("e")).collect()}
    approx = {(r.district, r.month): r.addresses for r in R.district_distinct_addresses_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)


def test_embeddings_are_created_once_per_text(spark, tmp_path):
    from civicflow.plans.search import load_embeddings
    staging = spark.createDataFrame(
        [("1", "1 MAIN ST", dt.date(2024, 1, 1), "Graffiti", None, "tag", None, 3, "Open", "h1"),
         ("2", "1 MAIN ST", dt.date(2024, 1, 2), "Graffiti", None, "TAG ", None, 3, "Open", "h2"),
         ("3", "2 OAK ST", None, "Noise", "loud", "music", "late", None, "Closed", "h3")],
        "service_request_id string, address string, opened_date date, category string, subcategory string, "
        "description string, agency_notes string, district int, status string, row_hash string")
    path = str(tmp_path / "emb")
    assert load_embeddings(spark, staging, path, dim=16) == 2
    assert load_embeddings(spark, staging, path, dim=16) == 0
    table = spark.read.parquet(path).collect()
    assert len({r.content_hash for r in table}) == len(table) == 2
    assert sorted(r.emb_id for r in table) == [1, 2]
    assert all(len(r.embedding) == 16 for r in table)
    oak = [r for r in table if r.case_id == "3"][0]
    assert oak.text == "Noise | loud | music | 2 OAK ST | late"
    assert json.loads(oak.meta) == {"district": None, "opened_date": None, "category": "Noise"}


def test_near_duplicates_at_a_busy_address_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(D, "PART", 16)
    monkeypatch.setattr(D, "COMPARED", 5)
    rng = np.random.default_rng(5)
    kinds = rng.normal(size=(6, 8))
    rows = [(i, "1 A ST", dt.date(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 70))),
             (kinds[rng.integers(0, 6)] + rng.normal(size=8) * 0.05).astype(np.float32).tolist()) for i in range(150)]
    df = spark.createDataFrame(rows, "emb_id long, address string, opened_date date, embedding array<float>")
    unit = {r[0]: np.array(r[3]) / np.linalg.norm(r[3]) for r in rows}
    expected = {}
    for b, _, late, _ in rows:
        earlier = [(early, a) for a, _, early, _ in rows
                   if (early, a) < (late, b) and (late - early).days <= 3 and unit[a] @ unit[b] > 0.98]
        if earlier:
            expected[b] = min(earlier)[1]
    assert len(expected) > 20
    assert {r.emb_id: r.duplicate_of for r in D.near_duplicates(df).collect()} == expected


def test_hashed_vectors_take_four_bytes_a_component():
    vector = hashed_vector(["a", "b", "a"], 64)
    assert vector.nbytes == 256 and abs(np.linalg.norm(vector) - 1) < 1e-6
