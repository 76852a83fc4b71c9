"""Spending levels, code bundles and the backtest against brute-force or hand-worked answers."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from builders import providers, spend
from claim_signals import schemas
from claim_signals.operators import levels, profiles, screens
from claim_signals.plans.backtest import screening_backtest


def every_split(n, least):
    """All ways to cut ``n`` values into stretches of ``least`` or more, by their starts."""
    def after(start):
        yield [start]
        for cut in range(start + least, n - least + 1):
            yield from ([start, *rest] for rest in after(cut))
    return after(0)


@pytest.mark.parametrize("seed", range(60))
def test_levels_equal_the_best_of_all_splits(seed):
    r = random.Random(seed)
    n = r.randrange(1, 17)
    values = [float(r.choice([0, 0, 1, 1, 10, 10, 50, r.randrange(100)])) for _ in range(n)] if seed % 3 else [r.choice([3.3, 7.7])] * n
    if n < 6:
        assert levels.best_levels(np.array(values)) == [0]
        return
    step = math.log(n) * sum((a - b) ** 2 for a, b in itertools.pairwise(values)) / (n - 1)

    def cost(starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + step * (len(starts) - 1)

    costs = {tuple(s): cost(s) for s in every_split(n, 3)}
    least = min(costs.values())
    want = min((s for s, c in costs.items() if c <= least * (1 + 1e-9) + 1e-12), key=lambda s: (len(s), s))
    assert levels.best_levels(np.array(values)) == list(want)


def test_levels_of_providers(spark):
    paid = [100] * 4 + [900] * 5
    rows = [("A", "X", f"2021-{m:02d}", p - 1, 1, 1) for m, p in zip([1, 2, 3, 5, 6, 7, 8, 9, 10], paid)] + [("A", "Y", f"2021-{m:02d}", 1, 1, 1) for m in (1, 2, 3, 5, 6, 7, 8, 9, 10)]
    rows += [("B", "X", "2021-01", None, 1, 1)]
    day = lambda m: dt.date(2021, m, 1)
    assert sorted(map(tuple, levels.spend_change_points(spend(spark, rows)).collect())) == [
        ("A", 1, day(1), day(5), 4, 100.0), ("A", 2, day(6), day(10), 5, 900.0), ("B", 1, day(1), day(1), 1, 0.0)]


def test_bundles_equal_trying_all_sets(spark):
    r = random.Random(8)
    kinds = {f"P{i}": ["Clinic", "Lab", None][i % 3] for i in range(90)}
    baskets = {}
    for i, npi in enumerate(kinds):
        for month in (1, 2):
            usual = ["A", "B", "C"] if kinds[npi] == "Lab" or i in (3, 6) else ["D", "E"]
            baskets[npi, month] = {c for c in usual if r.random() < 0.9} | set(r.sample("FGH", r.randrange(2))) or {"D"}
    rows = [(npi, c, f"2021-{m:02d}", 1, 1, 1) for (npi, m), codes in baskets.items() for c in codes for _ in range(2)]
    got = profiles.code_bundles(spend(spark, rows), providers(spark, [(n, n, k) for n, k in kinds.items()]), 0.05, 0.1)
    want = []
    codes = sorted(set().union(*baskets.values()))
    for size in range(2, len(codes) + 1):
        for bundle in itertools.combinations(codes, size):
            holders = [key for key, held in baskets.items() if held >= set(bundle)]
            if 20 * len(holders) < len(baskets):
                continue
            for npi in sorted({n for n, _ in holders if kinds[n]}):
                share = len({n for n, _ in holders if kinds[n] == kinds[npi]}) / 30
                if share < 0.1:
                    want.append((npi, "|".join(bundle), sum(n == npi for n, _ in holders), len(holders), share))
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_flags_before_a_cutoff_and_exclusions_after_it(spark):
    paid = [("A", "X", "2019-05", 20_000, 50, 1), ("B", "X", "2019-05", 5, 1, 1), ("C", "X", "2019-05", 20_000, 50, 1), ("D", "X", "2019-06", 20_000, 50, 1),
            ("E", "X", "2020-05", 20_000, 50, 1)]
    listed = [("A", "20210305"), ("C", "20190101"), ("C", "20220101"), ("E", "20230101"), ("D", "20201399"), ("Q", "20210101")]
    exclusions = spark.createDataFrame([tuple({"npi": n, "excl_date": d}.get(c) for c in schemas.EXCLUSION_COLUMNS) for n, d in listed], schemas.EXCLUSIONS)
    known = providers(spark, [(n, n, "Clinic") for n in "ABCDE"])
    found = screening_backtest(spend(spark, paid), known, exclusions, [dt.date(2020, 1, 1), dt.date(2018, 1, 1)]).collect()
    got = {(r.cutoff.year, r.flag_type): tuple(r)[2:] for r in found}
    assert len(found) == 12 and got[2020, screens.DENSITY] == (3, 1, 2, 1, 1.5)  # A, B and D are watched; A and D flagged; A is listed later
    assert got[2020, screens.PRICE] == (3, 1, 0, 0, None) and got[2018, screens.DENSITY] == (0, 0, 0, 0, None)
