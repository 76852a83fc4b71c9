"""Plan checks: no row-at-a-time Python, no cartesian products, pruned and
filtered scans."""

import os

import pytest

from claim_signals import jobs

QUERY_JOBS = [
    "peer_benchmarks", "code_benchmarks", "price_outliers", "concentration_flags", "new_entrants",
    "new_entrants_first_month", "volume_outliers", "percentile_outliers", "percentile_outliers_approx",
    "claim_density", "screen_all", "review_priorities", "provider_monthly", "provider_stats", "provider_features",
    "provider_totals", "repeated_spend_grain", "spend_overview", "top_providers", "spend_outliers", "code_mix",
    "signature_codes", "notable_findings", "spike_series", "peak_spikes", "summary", "flagged_providers",
    "spend_trend", "provider_dossiers", "research_leads", "exclusion_matches", "check_integrity",
    "registry_quarantine", "cohort_entities", "enrichment_queue", "apply_enrichment", "upsert_providers",
    "backfill_providers", "mark_excluded", "clean_paid", "flag_digest", "peer_group_sizes",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_no_python_rows_or_cartesian_products(spark, data_root, name):
    plan = executed_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.claim_density(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "payments.parquet" in line][0]
    assert "servicing_provider_npi_num" not in scan
    assert "IsNotNull(total_unique_beneficiaries)" in scan or "GreaterThan(total_unique_beneficiaries,0)" in scan


def test_the_forest_scores_rows_once_and_in_batches(spark, data_root):
    plan = executed_plan(jobs.isolation_forest(spark, os.path.join(data_root, "sf0.001")))
    assert "ExistingRDD" in plan  # the saved scores, for the cut and for the result
    assert "MapInPandas" not in plan and "BatchEvalPython" not in plan
