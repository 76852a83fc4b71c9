"""Properties: exact ranks against a brute-force rank, and results that do not
depend on how the input is partitioned."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import AS_OF, providers, spend
from claim_signals.operators import screens
from claim_signals.params import ScreeningParams

AMOUNTS = st.one_of(st.none(), st.sampled_from([40_000, 50_000, 50_001, 60_000, 75_000, 75_000, 90_000, 120_000]))


def brute_force_flags(rows, rank_floor, paid_floor):
    """Percent rank by definition: rows in the group paying strictly less, nulls last."""
    out = []
    groups = {}
    for npi, code, paid in rows:
        groups.setdefault(code, []).append((npi, paid))
    for code, members in groups.items():
        n = len(members)
        for npi, paid in members:
            if paid is None:
                continue
            below = sum(1 for _, other in members if other is not None and other < paid)
            rank = below / (n - 1) if n > 1 else 0.0
            if rank >= rank_floor and paid > paid_floor:
                out.append((npi, code, rank))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from(["X1", "X2"]), AMOUNTS),
                min_size=1, max_size=30),
       st.sampled_from([1, 3, 128]))
def test_exact_percentile_matches_brute_force(spark, data, buckets):
    p = providers(spark, [("A", "a", "Clinic"), ("B", "b", "Clinic"), ("C", "c", "Clinic")])
    s = spend(spark, [(npi, code, "2021-01", paid, 1, 1) for npi, code, paid in data])
    params = ScreeningParams(percentile_rank=0.6, percentile_split_buckets=buckets)
    got = sorted(
        (r["npi"], r["reason"].rsplit(" ", 1)[-1], r["flag_score"])
        for r in screens.percentile_outliers(s, p, params).collect()
    )
    want = brute_force_flags(data, 0.6, 50_000)
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    assert all(g[2] == pytest.approx(w[2]) for g, w in zip(got, want))


def test_run_time_does_not_shift_with_the_session_zone(spark):
    from claim_signals.functions.exprs import run_time

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(run_time(AS_OF).alias("t")).first()["t"] == AS_OF
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
