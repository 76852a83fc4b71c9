"""Features, the isolation forest and the exploratory studies."""

import pytest
from pyspark.sql import functions as F

from builders import providers, spend
from claim_signals.operators import explore, features, forest
from claim_signals.params import ScreeningParams


def test_volatility_is_sample_deviation_of_monthly_levels(spark):
    rows = [("A", "X1", "2021-01", 10_000, 10, 5), ("A", "X1", "2021-02", 30_000, 10, 5),
            ("A", "X2", "2021-02", 20_000, 10, 0), ("A", "X1", "2021-03", 10_000, 10, 5),
            ("B", "X1", "2021-01", 500, 4, 0)]
    stats = {r["npi"]: r for r in features.provider_stats(features.provider_monthly(spend(spark, rows))).collect()}
    assert stats["A"]["spend_volatility"] == pytest.approx(23094.0108, abs=1e-4)
    assert stats["A"]["beneficiary_ratio"] == pytest.approx(40 / 15)
    assert stats["B"]["spend_volatility"] is None
    assert stats["B"]["beneficiary_ratio"] is None


def test_forest_finds_planted_outliers_and_ignores_partitioning(spark):
    rows = [(f"N{i:03d}", *(1.0 + 0.01 * ((i * k) % 7) for k in range(1, 8))) for i in range(97)]
    rows += [("FAR1", *([50.0] * 7)), ("FAR2", *([-40.0] * 7)), ("FAR3", 80.0, 1.0, 1.0, 1.0, 1.0, 1.0, -60.0)]
    cols = features.FEATURE_COLUMNS
    df = spark.createDataFrame(rows, ["npi", *cols])
    scored = forest.isolation_forest(df, cols)
    out = sorted(r["npi"] for r in scored.where("is_outlier").collect())
    assert out == ["FAR1", "FAR2", "FAR3"]
    again = forest.isolation_forest(df.repartition(7), cols).orderBy("npi").collect()
    assert [r["anomaly_score"] for r in again] == [r["anomaly_score"] for r in scored.orderBy("npi").collect()]
    assert all(0.0 < r["anomaly_score"] <= 1.0 for r in again)


def test_forest_gives_no_outliers_for_identical_rows(spark):
    cols = features.FEATURE_COLUMNS
    df = spark.createDataFrame([(f"S{i}", *([3.0] * 7)) for i in range(20)], ["npi", *cols])
    assert forest.isolation_forest(df, cols).where("is_outlier").count() == 0
    one = spark.createDataFrame([("S0", *([3.0] * 7))], ["npi", *cols])
    assert forest.isolation_forest(one, cols).where("is_outlier").count() == 0


def test_ml_flags_one_per_outlier(spark):
    scored = spark.createDataFrame([("A", 0.9, True), ("B", 0.4, False)], "npi string, anomaly_score double, is_outlier boolean")
    flags = forest.ml_flags(scored).collect()
    assert [(r["npi"], r["flag_type"], r["flag_score"]) for r in flags] == [("A", "ML_ISOLATION_FOREST", 1.0)]


def test_spend_outliers_need_eleven_providers(spark):
    def run(n_small):
        rows = [(f"P{i:02d}", "X1", "2021-01", 100, 1, 1) for i in range(n_small)] + [("BIG", "X1", "2021-01", 1e6, 1, 1)]
        return explore.spend_outliers(spend(spark, rows)).collect()

    assert [r["npi"] for r in run(10)] == ["BIG"]
    assert run(9) == []


def test_top_providers_rank_and_share(spark):
    rows = [("A", "X1", "2021-01", 300, 1, 1), ("B", "X1", "2021-01", 100, 1, 1), ("C", "X1", "2021-01", 100, 1, 1)]
    top = explore.top_providers(spend(spark, rows), ScreeningParams(top_n=2)).collect()
    assert [(r["rank"], r["npi"], r["pct_of_total"]) for r in top] == [(1, "A", 60.0), (2, "B", 20.0)]


def test_code_mix_shares_sum_to_one_and_cohort_repeats_add_nothing(spark):
    rows = [("A", "X1", "2021-01", 100, 1, 1), ("A", "X2", "2021-02", 300, 3, 1), ("B", "X1", "2021-01", 50, 1, 1)]
    cohort = spark.createDataFrame([("A",), ("A",), ("Z",)], "npi string")
    mix = explore.code_mix(spend(spark, rows), cohort)
    assert mix.count() == 2
    assert mix.agg(F.sum("spend_share")).first()[0] == pytest.approx(1.0)
    x1 = mix.where("hcpcs_code = 'X1'").first()
    # the benchmark uses all providers: (100 + 50) / 2 claims
    assert x1["benchmark_paid_per_claim"] == pytest.approx(75.0)


def test_signature_codes_boundaries(spark):
    p = providers(spark, [("A", "a", "Clinic")])
    mix = spark.createDataFrame(
        [("A", "X1", 20_000.0, 10, 5, 2000.0, 1000.0, 2.0, 0.20), ("A", "X2", 20_000.0, 10, 5, 2000.0, 900.0, 2.2, 0.1),
         ("A", "X3", 5_000.0, 10, 5, 500.0, 100.0, 5.0, 0.1), ("A", "X4", 50.0, 1, 1, 50.0, 50.0, 1.0, 0.21)],
        "npi string, hcpcs_code string, total_paid double, total_claims long, total_beneficiaries long, "
        "paid_per_claim double, benchmark_paid_per_claim double, price_ratio double, spend_share double",
    )
    sig = explore.signature_codes(mix, p)
    assert sorted(r["hcpcs_code"] for r in sig.collect()) == ["X2", "X4"]
    findings = {r["finding"]: (r["hcpcs_code"], r["value"]) for r in explore.notable_findings(sig).collect()}
    assert findings == {"highest_price_ratio": ("X2", 2.2), "highest_spend_share": ("X4", 0.21)}


@pytest.mark.parametrize(
    "months, amounts, expected",
    [
        (["2021-01", "2021-02", "2021-03", "2021-04", "2021-05", "2021-06"], [100, 100, 100, 100, 100, 700], 3.5),
        (["2021-01", "2021-03", "2021-06", "2021-07", "2022-01", "2022-05"], [100, 100, 100, 100, 100, 700], 3.5),
        (["2021-01", "2021-02", "2021-03", "2021-04", "2021-05", "2021-06"], [0, 0, 0, 0, 0, 50], 6.0),
        (["2021-01", "2021-02", "2021-03", "2021-04", "2021-05", "2021-06"], [0, 0, 0, 0, 0, 0], None),
    ],
)
def test_spike_series_counts_observed_months(spark, months, amounts, expected):
    rows = [("A", "X1", m, a, 1, 1) for m, a in zip(months, amounts)]
    series = explore.spike_series(spend(spark, rows)).orderBy("period").collect()
    assert [r["spike_factor"] for r in series[:5]] == [None] * 5
    assert series[5]["spike_factor"] == (pytest.approx(expected) if expected is not None else None)


def test_peak_spike_earliest_month_wins_a_tie(spark):
    p = providers(spark, [("A", "Alpha", "Clinic")])
    series = spark.createDataFrame(
        [("A", "2021-06-01", 600.0, 200.0, 3.0), ("A", "2021-09-01", 900.0, 300.0, 3.0), ("A", "2021-07-01", 10.0, 5.0, 2.0)],
        "npi string, period string, spend double, rolling_mean double, spike_factor double",
    ).withColumn("period", F.to_date("period"))
    peaks = explore.peak_spikes(series, p).collect()
    assert [(r["spike_month"], r["amount"], r["name"]) for r in peaks] == [("2021-06", 600.0, "Alpha")]


def test_forest_labels_about_three_percent_of_providers(spark, data_root):
    from claim_signals import jobs

    scored = jobs.isolation_forest(spark, f"{data_root}/sf0.01")
    n, k = scored.count(), scored.where("is_outlier").count()
    assert n > 300
    assert 0.02 <= k / n <= 0.04


def test_outlier_study_writes_reports_and_one_row_per_cohort_npi(spark, data_root, scratch_dir):
    import os

    from claim_signals.jobs import Inputs
    from claim_signals.plans import studies

    t = Inputs(spark, f"{data_root}/sf0.01")
    cohort = t.table("cohort")
    out = studies.outlier_study(t.spend, t.providers, t.table("registry"), cohort, scratch_dir)
    rows = out.collect()
    assert sorted(r["npi"] for r in rows) == sorted({r["npi"] for r in cohort.collect()})
    for report in ("entities", "signature_codes", "peak_spikes"):
        assert any(f.endswith(".csv") for f in os.listdir(os.path.join(scratch_dir, report)))
    assert all(r["signature_codes"] >= 0 for r in rows)


def test_code_and_spike_studies_use_the_spend_outliers(spark, data_root):
    from claim_signals.jobs import Inputs
    from claim_signals.plans import studies

    t = Inputs(spark, f"{data_root}/sf0.01")
    outliers = {r["npi"] for r in explore.spend_outliers(t.spend).collect()}
    code = studies.code_study(t.spend, t.providers)
    assert {r["npi"] for r in code.signatures.collect()} <= outliers
    paid = [r["total_paid"] for r in code.signatures.collect()]
    assert paid == sorted(paid, reverse=True)
    assert code.findings.count() <= 2
    spikes = studies.spike_study(t.spend, t.providers).collect()
    assert {r["npi"] for r in spikes} <= outliers
    assert all(r["spike_factor"] > 2.0 for r in spikes)


def test_model_flags_replace_earlier_model_flags(spark):
    import datetime as dt

    from claim_signals import schemas
    from claim_signals.plans.screening import replace_model_flags

    old = dt.datetime(2024, 1, 1)
    existing = spark.createDataFrame(
        [("A", "ML_ISOLATION_FOREST", 1.0, "old", old), ("A", "ML_ISOLATION_FOREST", 1.0, "old", old),
         ("B", "CLAIM_MILL_RATIO", 25.0, "kept", old), (None, None, None, None, old)],
        schemas.FLAGS,
    )
    fresh = spark.createDataFrame([("C", "ML_ISOLATION_FOREST", 1.0, "new", old)], schemas.FLAGS)
    once = replace_model_flags(existing, fresh)
    twice = replace_model_flags(once, fresh)
    for table in (once, twice):
        rows = sorted((r["npi"] or "", r["flag_type"] or "") for r in table.collect())
        assert rows == [("", ""), ("B", "CLAIM_MILL_RATIO"), ("C", "ML_ISOLATION_FOREST")]
