"""Reviews over time, restated spend, sketches, networks and misspelt names, against hand-worked or brute-force answers."""

import bisect
import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import providers, spend
from claim_signals import schemas
from claim_signals.functions.ranks import numbered
from claim_signals.operators import exclusions, history, networks
from claim_signals.plans.restatements import restate_spend
from claim_signals.sources.store import replace_table
from claim_signals.sources.tables import current

day = lambda text: dt.date.fromisoformat(text)


def test_rows_are_numbered_over_many_tasks(spark):
    rows = spark.range(2000).selectExpr("if(id % 3 = 0, null, id % 3) as g", "id * 7919 % 2003 as v").repartition(7)
    got = numbered(rows, "g", [F.desc("v")]).collect()
    for g in (None, 1, 2):
        mine = sorted((r for r in got if r.g == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1)) and mine == sorted(mine, key=lambda r: -r.v)


def test_risk_history_merges_equal_runs(spark):
    runs = [dt.datetime(2024, m, 5, 9) for m in (1, 2, 3, 4)]
    raised = [("A", 0), ("A", 0), ("B", 0), ("A", 1), ("A", 1), ("B", 1), ("B", 2), ("Z", 3), (None, 3)]
    flags = spark.createDataFrame([(npi, "F", 1.0, "r", runs[i]) for npi, i in raised], schemas.FLAGS)
    paid = spend(spark, [("A", "X", "2023-01", 10, 1, 1), ("B", "X", "2024-02", 5, 1, 1), ("C", "X", "2023-01", 9, 1, 1)])
    known = providers(spark, [(n, n, None) for n in "ABC"])
    got = sorted(map(tuple, history.provider_risk_history(flags, paid, known).collect()))
    # Spend of February counts from the run in March on; the fourth run flagged nobody known.
    assert got == [
        ("A", day("2024-01-05"), day("2024-02-05"), 2, 2, 1, 10.0), ("A", day("2024-03-05"), day("2024-04-05"), 2, 0, None, 10.0),
        ("B", day("2024-01-05"), day("2024-02-05"), 2, 1, 2, 0.0), ("B", day("2024-03-05"), day("2024-03-05"), 1, 1, 1, 5.0),
        ("B", day("2024-04-05"), day("2024-04-05"), 1, 0, None, 5.0)]
    assert history.provider_risk_history(flags.limit(0), paid, known).count() == 0


def test_restated_months_are_rewritten_and_others_keep_their_files(spark):
    old = [("A", "X", "2021-01", 1.25, 1, 1), ("A", "X", "2021-01", 1.25, 1, 1), ("A", "X", "2021-02", 2, 1, 1), ("A", "X", "2021-03", None, 1, None)]
    new = [("A", "X", "2021-03", None, 1, None), ("A", "X", "2021-01", 1.25, 1, 1), ("B", "X", "2021-01", 3, 1, 1), ("A", "Y", "2021-04", 7, 1, 1)]
    replace_table(spend(spark, old), "spend")
    files = set(current(spark, "spend").inputFiles())
    report = restate_spend(spend(spark, new))
    assert sorted(map(tuple, report.collect())) == [
        (day("2021-01-01"), "changed", 1, 1, 1.75), (day("2021-02-01"), "gone", 0, 1, -2.0),
        (day("2021-03-01"), "same", 0, 0, 0.0), (day("2021-04-01"), "new", 1, 0, 7.0)]
    assert len(files & set(current(spark, "spend").inputFiles())) == 1
    rows = lambda df: sorted(map(str, df.select(*schemas.SPEND_COLUMNS).collect()))
    assert rows(current(spark, "spend")) == rows(spend(spark, new))
    again = restate_spend(spend(spark, new).repartition(5))
    assert {r.change for r in again.collect()} == {"same"}


@pytest.mark.parametrize("seed", range(2))
def test_core_levels_equal_peeling(spark, seed):
    r = random.Random(seed)
    edges = {tuple(sorted(r.sample(range(40), 2))) for _ in range(120)} | {tuple(sorted((100 + i, 101 + i))) for i in range(6)}
    partners = defaultdict(set)
    for a, b in edges:
        partners[a].add(b)
        partners[b].add(a)
    left, want, k = {a: set(b) for a, b in partners.items()}, {}, 0
    while left:
        least = min(left, key=lambda a: len(left[a]))
        k = max(k, len(left[least]))
        want[least] = (len(partners[least]), k)
        for b in left.pop(least):
            left[b].discard(least)
    links = spark.createDataFrame([*edges, *((b, a) for a, b in edges)], "a long, b long")
    assert {x.node: (x.partners, x.core_level) for x in networks.core_levels(links).collect()} == want


def test_settled_nodes_are_not_looked_at_again(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(5, 14)]  # sinks node by node, from its loose end
    edges = [(a, b) for a in range(1, 6) for b in range(a + 1, 6)] + chain
    looked_at, write = [], networks.stored

    def counted(df, name):
        out = write(df, name)
        if name == "open_nodes":
            looked_at.append(out.count())
        return out

    monkeypatch.setattr(networks, "stored", counted)
    links = spark.createDataFrame([*edges, *((b, a) for a, b in edges)], "a long, b long")
    assert {x.node: x.core_level for x in networks.core_levels(links).collect()} == {i: 4 if i < 6 else 1 for i in range(1, 15)}
    assert len(looked_at) > 5 and max(looked_at) == 1


def test_money_that_stays_in_a_ring(spark):
    bills = [("A", "C"), ("A", "D"), ("B", "C"), ("B", "D"), ("A", "E"), ("C", "A"), ("A", "A"), ("A", " "), ("A", None)]
    rows = [(b, "X", "2021-01", None if s == "E" else 10, 1, 1, s) for b, s in bills]
    got = {x.npi: tuple(x)[1:] for x in networks.billing_rings(spend(spark, rows)).collect()}
    assert got == {"A": (3, 2, 30.0), "B": (2, 2, 20.0), "C": (2, 2, 30.0), "D": (2, 2, 20.0), "E": (1, 1, 0.0)}


def test_every_name_within_two_edits_is_found(spark):
    r = random.Random(4)

    def edited(name, edits):
        for _ in range(edits):
            at = r.randrange(len(name))
            name = name[:at] + r.choice(["", r.choice("ABC"), name[at] + r.choice("ABC")]) + name[at + 1 :]
        return name

    # Names made up for the test, from few letters so that many are close.
    base = ["".join(r.choice("ABC") for _ in range(r.randrange(6, 16))) for _ in range(60)]
    ours = [(str(i), edited(r.choice(base), r.randrange(4)), r.choice(["OR", "WA", None])) for i in range(150)]
    listed = [(edited(r.choice(base), r.randrange(4)), r.choice(["OR", "WA", None])) for _ in range(150)]
    column = lambda c: {"npi": "0", "bus_name": "", "first_name": None}.get(c)
    listings = spark.createDataFrame([tuple({"last_name": f"{n[:4]}-{n[4:].lower()}", "state": s, "dob": str(i)}.get(c, column(c)) for c in schemas.EXCLUSION_COLUMNS)
                                      for i, (n, s) in enumerate(listed)], schemas.EXCLUSIONS)
    got = exclusions.misspelt_exclusions(spark.createDataFrame(ours, "npi string, name string, state string"), listings).collect()

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    want = [(npi, f" {n[:4]}-{n[4:].lower()}", d) for (npi, name, s), (n, t) in itertools.product(ours, listed)
            if s and s == t and min(len(name), len(n)) >= 8 and (d := distance(name, n)) in (1, 2)]
    assert sorted((x.npi, x.listed_name, x.edits) for x in got) == sorted(want) and len(want) > 20
