"""Boundary cases of the benchmarks and the six rule screens, worked out by hand."""

import pytest

from builders import AS_OF, providers, spend
from claim_signals.operators import screens
from claim_signals.params import ScreeningParams


def months(start_year, start_month, n):
    out, y, m = [], start_year, start_month
    for _ in range(n):
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def _price_group(spark, n_cheap):
    ids = [f"P{i:03d}" for i in range(n_cheap + 1)]
    prov = providers(spark, [(i, i, "Clinic") for i in ids])
    rows = [(i, "X1", "2021-03", 100, 1, 1) for i in ids[:-1]] + [(ids[-1], "X1", "2021-03", 25_000, 25, 1)]
    return spend(spark, rows), prov


def test_price_outlier_needs_27_rows(spark):
    s, p = _price_group(spark, 26)
    flags = screens.price_outliers(s, p).collect()
    assert len(flags) == 1
    assert flags[0]["flag_score"] == pytest.approx(5.0037, abs=1e-4)
    assert flags[0]["flag_type"] == "PRICE_Z_SCORE_OUTLIER"
    s, p = _price_group(spark, 25)
    assert screens.price_outliers(s, p).count() == 0


def test_concentration_share_floor_and_exemptions(spark):
    p = providers(
        spark,
        [("A", "ALPHA CLINIC", "Clinic"), ("B", "BETA", "Clinic"), ("C", None, "Clinic"),
         ("D", "DELTA TRANSPORT", "Clinic"), ("E", "ECHO", "Ambulance"),
         ("F", "FOX", "End-Stage Renal Disease (ESRD) Treatment Facility")],
    )
    rows = [("A", "X1", "2021-01", 960_000, 10, 5), ("A", "X2", "2021-02", 40_000, 10, 5),
            ("B", "X1", "2021-01", 950_000, 10, 5), ("B", "X2", "2021-02", 50_000, 10, 5)]
    for npi in "CDEF":
        rows += [(npi, "X1", "2021-01", 960_000, 10, 5), (npi, "X2", "2021-02", 40_000, 10, 5)]
    flags = screens.concentration_flags(spend(spark, rows), p).collect()
    # F uses the ASCII hyphen, which is not the exempt spelling
    assert sorted(r["npi"] for r in flags) == ["A", "F"]
    assert flags[0]["flag_score"] == pytest.approx(0.96)
    even = [("A", "X1", m, 100_000, 10, 5) for m in months(2021, 1, 12)]
    assert screens.concentration_flags(spend(spark, even), p).count() == 0


def test_new_entrant_uses_lifetime_total(spark):
    p = providers(spark, [("A", "a", "Clinic"), ("B", "b", "Clinic")])
    rows = [("A", "X1", m, 100_000, 10, 5) for m in months(2020, 2, 12)]
    rows += [("B", "X1", m, 100_000, 10, 5) for m in months(2020, 1, 12)]
    flags = screens.new_entrants(spend(spark, rows), p).collect()
    assert [r["npi"] for r in flags] == ["A"]
    assert flags[0]["flag_score"] == 1.0
    assert "Total paid" in flags[0]["reason"]
    # the first month alone is far below the limit
    assert screens.new_entrants(spend(spark, rows), p, basis="first_month").count() == 0


def test_volume_outlier_needs_eleven_peers(spark):
    def case(n_others):
        ids = [f"P{i:02d}" for i in range(n_others)]
        p = providers(spark, [(i, i, "Clinic") for i in ids + ["BIG"]])
        rows = [(i, "X1", "2021-05", 10, 1, 1) for i in ids] + [("BIG", "X1", "2021-05", 10_000, 1000, 100)]
        return screens.volume_outliers(spend(spark, rows), p).collect()

    flags = case(10)
    assert len(flags) == 1 and flags[0]["npi"] == "BIG"
    assert flags[0]["flag_score"] == pytest.approx(10.8911, abs=1e-4)
    assert case(9) == []


def test_percentile_rank_ties_and_lone_rows(spark):
    p = providers(spark, [("A", "a", "Clinic"), ("B", "b", "Clinic"), ("C", "c", "Clinic"), ("D", "d", None)])
    two = [("A", "X1", "2021-01", 60_000, 1, 1), ("B", "X1", "2021-01", 70_000, 1, 1)]
    flags = screens.percentile_outliers(spend(spark, two), p).collect()
    assert [(r["npi"], r["flag_score"]) for r in flags] == [("B", 1.0)]
    tied = two + [("C", "X1", "2021-01", 70_000, 1, 1)]
    assert screens.percentile_outliers(spend(spark, tied), p).count() == 0
    lone = [("A", "X9", "2021-01", 90_000, 1, 1)]
    assert screens.percentile_outliers(spend(spark, lone), p).count() == 0
    # null taxonomy is its own group; its reason is null
    nulls = [("D", "X1", "2021-01", 60_000, 1, 1), ("D", "X1", "2021-01", 80_000, 1, 1)]
    flags = screens.percentile_outliers(spend(spark, nulls), p).collect()
    assert len(flags) == 1 and flags[0]["reason"] is None


def test_percentile_nulls_rank_last_and_floor_applies_after_ranking(spark):
    p = providers(spark, [("A", "a", "Clinic")])
    rows = [("A", "X1", "2021-01", 1_000, 1, 1), ("A", "X1", "2021-01", 60_000, 1, 1),
            ("A", "X1", "2021-01", None, 1, 1)]
    # ranks: 1000 -> 0, 60000 -> 0.5, null -> 1.0 (never flagged: paid is null)
    assert screens.percentile_outliers(spend(spark, rows), p).count() == 0


def test_split_ranking_of_hot_groups_is_exact(spark, data_root):
    from claim_signals.jobs import Inputs

    t = Inputs(spark, f"{data_root}/sf0.01")
    usual = screens.percentile_outliers(t.all_spend, t.providers)
    split = screens.percentile_outliers(
        t.all_spend, t.providers, ScreeningParams(percentile_split_buckets=4)
    )
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, usual.collect()))
    # groups with many tied amounts straddling bucket cuts
    p = providers(spark, [(f"P{i}", f"p{i}", "Clinic") for i in range(10)])
    rows = [(f"P{i % 10}", "X1", "2021-01", 50_000 + 1_000 * (i % 7), 1, 1) for i in range(300)]
    rows += [("P1", "X1", "2021-01", 99_000, 1, 1), ("P2", "X1", "2021-01", 99_000, 1, 1), ("P3", "X1", "2021-01", 99_500, 1, 1)]
    s = spend(spark, rows)
    usual = screens.percentile_outliers(s, p, ScreeningParams(percentile_rank=0.9))
    split = screens.percentile_outliers(
        s, p, ScreeningParams(percentile_rank=0.9, percentile_split_buckets=8)
    )
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, usual.collect()))
    assert usual.count() > 0


def test_approximate_percentile_matches_exact_within_bound(spark):
    p = providers(spark, [(f"P{i}", f"p{i}", "Clinic") for i in range(40)])
    big = [(f"P{i % 40}", "X1", "2021-01", 40_000 + (i * 7919) % 30_011, 1, 1) for i in range(3000)]
    small = [(f"P{i}", "X2", "2021-01", 51_000 + i, 1, 1) for i in range(40)]
    s = spend(spark, big + small)
    exact = screens.percentile_outliers(s, p).withColumnRenamed("flag_score", "exact")
    approx = screens.percentile_outliers_approx(s, p, exact_max_rows=1000).withColumnRenamed("flag_score", "approx")
    # amounts in the big group are distinct, so (npi, reason, paid) is not needed: ranks are compared by order
    e = sorted(r["exact"] for r in exact.where("reason LIKE '%X1'").collect())
    a = sorted(r["approx"] for r in approx.where("reason LIKE '%X1'").collect())
    # every row with exact rank >= 0.991 must be flagged, none below 0.989
    must = [x for x in e if x >= 0.991]
    assert len(a) >= len(must)
    assert len(a) <= len(e) + sum(1 for x in range(3000) if 0.989 <= x / 2999 < 0.99)
    for got, want in zip(reversed(a), reversed(e)):
        assert abs(got - want) <= 0.001
    # the small group is ranked exactly
    assert [r["approx"] for r in approx.where("reason LIKE '%X2'").collect()] == [1.0]


def test_claim_density_threshold(spark):
    p = providers(spark, [("A", "a", "Clinic")])
    flags = screens.claim_density(spend(spark, [("A", "X1", "2021-01", 10_001, 101, 5)]), p).collect()
    assert flags[0]["flag_score"] == pytest.approx(20.2)
    assert flags[0]["reason"] == "101 claims for 5 beneficiaries on code X1 (20.2 claims per beneficiary)"
    for row in [("A", "X1", "2021-01", 10_000, 101, 5), ("A", "X1", "2021-01", 50_000, 100, 5),
                ("A", "X1", "2021-01", 50_000, 500, 0), ("A", "X1", "2021-01", 50_000, 500, None)]:
        assert screens.claim_density(spend(spark, [row]), p).count() == 0


def test_screen_all_counts_equal_each_rule(spark, data_root):
    from claim_signals.jobs import Inputs

    t = Inputs(spark, f"{data_root}/sf0.001")
    s, p = t.spend, t.providers
    union = screens.screen_all(s, p, AS_OF)
    counts = {r["flag_type"]: r["count"] for r in union.groupBy("flag_type").count().collect()}
    assert counts.get("PERCENTILE_OUTLIER", 0) == screens.percentile_outliers(s, p).count()
    assert counts.get("CLAIM_MILL_RATIO", 0) == screens.claim_density(s, p).count()
    assert counts.get("SUDDEN_UTILIZATION", 0) == screens.new_entrants(s, p).count()
    assert union.where("detected_at IS NULL").count() == 0


def test_raising_a_threshold_never_adds_flags(spark, data_root):
    from claim_signals.jobs import Inputs

    t = Inputs(spark, f"{data_root}/sf0.001")
    low = screens.screen_all(t.spend, t.providers, AS_OF).count()
    strict = ScreeningParams(density_ratio=40.0, percentile_rank=0.995, new_entrant_spend=5_000_000.0)
    high = screens.screen_all(t.spend, t.providers, AS_OF, params=strict).count()
    assert high <= low


def test_bad_month_fails_the_load(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    with pytest.raises((PySparkException, Py4JJavaError)):
        spend(spark, [("A", "X1", "2021-13", 1, 1, 1)]).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_month_entrants_are_lifetime_entrants_on_test_tables(spark, data_root, folder):
    from claim_signals.jobs import Inputs

    t = Inputs(spark, f"{data_root}/{folder}")
    first = screens.new_entrants(t.all_spend, t.providers, basis="first_month").select("npi")
    total = screens.new_entrants(t.all_spend, t.providers).select("npi")
    assert first.subtract(total).count() == 0
