"""Physical-plan shape: no all-pairs joins, bounded single-partition steps, early top-k cuts."""

import contextlib
import io

import pytest

from civicflow.plans import accountability, evictions, requests, search

JOBS = [
    (evictions, "eviction_staging_load"), (evictions, "eviction_core_load"), (evictions, "landing_row_hash"),
    (evictions, "eviction_quality_checks"), (evictions, "eviction_quarantine_split"),
    (requests, "request_staging_load"), (requests, "request_core_load"), (requests, "request_status_latest"),
    (accountability, "roll_call_normalize"), (accountability, "platform_contradictions"),
    (accountability, "eviction_supervisor_asof"), (accountability, "eviction_surge_receipts"),
    (accountability, "district_monthly_summary"), (accountability, "supervisor_scorecard"),
    (search, "bm25_topk"), (search, "cosine_topk"), (search, "hybrid_search"),
    (search, "request_dedup_run"), (search, "request_id_glitch_pairs"), (search, "ivf_topk"),
]
TOP_K = {"bm25_topk", "cosine_topk", "hybrid_search", "ivf_topk"}


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_shape(spark, sf001, module, name):
    plan = physical_plan(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i + 1], f"unbounded single-partition step:\n{plan}"
    if name in TOP_K:
        assert "WindowGroupLimit" in plan and "Partial" in plan
