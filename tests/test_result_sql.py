"""Each job against the DuckDB statement that states its result, at sf0.01."""

import pytest

from civicflow.plans import accountability, evictions, requests, search
from tests.oracle import compare

CASES = [
    (evictions, "json_field_extract"), (evictions, "eviction_typed_clean"),
    (evictions, "eviction_keyed_rows"), (evictions, "staging_fingerprint"),
    (evictions, "eviction_staging_load"), (evictions, "eviction_core_load"),
    (evictions, "eviction_report_view"), (evictions, "surrogate_id_assign"),
    (evictions, "lineage_stamp"), (evictions, "eviction_quality_checks"),
    (evictions, "null_key_count"), (evictions, "orphan_district_count"),
    (evictions, "eviction_quarantine_split"), (evictions, "eviction_amendment_versions"),
    (evictions, "landing_replay_files"), (evictions, "reference_seed_load"),
    (evictions, "constraint_violations"), (evictions, "landing_row_hash"),
    (requests, "request_core_load"),
    (requests, "request_staging_load"), (requests, "request_business_key"),
    (requests, "request_address_normalize"), (requests, "request_canonical_text"),
    (requests, "request_status_latest"), (requests, "late_arrival_report"),
    (accountability, "roll_call_normalize"), (accountability, "legislative_behavior"),
    (accountability, "voting_record_report"),
    (accountability, "vote_file_delay"), (accountability, "platform_contradictions"),
    (accountability, "flashpoint_evidence_trail"), (accountability, "seat_history_build"),
    (accountability, "eviction_supervisor_asof"), (accountability, "eviction_dimension_enrich"),
    (accountability, "eviction_surge_receipts"), (accountability, "request_surge_receipts"),
    (accountability, "district_reason_mix"), (accountability, "district_monthly_summary"),
    (accountability, "address_activity_crosswalk"), (accountability, "supervisor_scorecard"),
    (search, "request_text_postings"), (search, "request_text_match"), (search, "bm25_topk"),
    (search, "cosine_topk"), (search, "request_exact_duplicates"),
    (search, "request_near_duplicates"), (search, "dedup_tier_metrics"),
    (search, "request_dedup_run"), (search, "request_id_glitch_pairs"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_its_result_sql(spark, sf001, module, name):
    sql = getattr(module, f"{name.upper()}_SQL")
    ok, message = compare(getattr(module, name)(spark, sf001), sf001, sql)
    assert ok, message
