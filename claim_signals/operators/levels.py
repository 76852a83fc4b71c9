"""Lasting changes in a provider's monthly spending."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.functions.exprs import cents

LEAST_MONTHS = 3
#: Costs that differ by less than this share count as equal.
TIE = 1e-9


def _spread(values: np.ndarray) -> np.ndarray:
    """``spread[i, j]``: the squared differences of ``values[i:j]`` from their mean, added up."""
    n = len(values)
    spread = np.zeros((n + 1, n + 1))
    mean, so_far, count = np.zeros(n), np.zeros(n), np.zeros(n)
    for j, value in enumerate(values):  # all stretches that end here take the value in
        count[: j + 1] += 1
        off = value - mean[: j + 1]
        mean[: j + 1] += off / count[: j + 1]
        so_far[: j + 1] += off * (value - mean[: j + 1])
        spread[: j + 1, j + 1] = so_far[: j + 1]
    return spread


def best_levels(values: np.ndarray) -> list[int]:
    """Where each level of a series begins, for the split of the lowest cost.

    A level has ``LEAST_MONTHS`` values or more. The cost is the spread of all values
    around their level's mean and, for each level after the first, ln(n) times the
    mean squared difference between neighbours. Of equal costs fewer levels
    win, then the earliest start of the second level, the third, and so on.
    """
    n = len(values)
    if n < 2 * LEAST_MONTHS:
        return [0]
    spread = _spread(values)
    step = math.log(n) * float(np.mean(np.diff(values) ** 2))
    rest = [spread[:, n].copy()]  # rest[k][i]: the lowest spread of values[i:] in k + 1 levels
    rest[0][n - LEAST_MONTHS + 1 :] = np.inf
    allowed = np.arange(n + 1) >= np.arange(n + 1)[:, None] + LEAST_MONTHS
    first = np.where(allowed, spread, np.inf)
    while len(rest) < n // LEAST_MONTHS and len(rest) * step <= min(r[0] + k * step for k, r in enumerate(rest)):
        rest.append((first + rest[-1]).min(axis=1))
    costs = [r[0] + k * step for k, r in enumerate(rest)]
    most = min(costs) * (1 + TIE)
    levels = next(k for k, cost in enumerate(costs) if cost <= most)
    starts, spent = [0], levels * step
    for k in range(levels, 0, -1):
        total = spent + first[starts[-1]] + rest[k - 1]
        start = int(np.flatnonzero(total <= max(most, total.min()))[0])
        spent += spread[starts[-1], start]
        starts.append(start)
    return starts


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["npi", "level", "first_period", "last_period", "n_months", "mean_paid"]
    for batch in batches:
        rows = []
        for npi, months in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            amounts = [m["cents"] for m in months]
            starts = best_levels(np.array(amounts, float) / 100)
            for level, (a, b) in enumerate(zip(starts, [*starts[1:], len(months)]), 1):
                rows.append((npi, level, months[a]["period"], months[b - 1]["period"], b - a, sum(amounts[a:b]) / (b - a) / 100))
        types = [pa.string(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.float64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names=names)


def spend_change_points(spend: DataFrame) -> DataFrame:
    """The levels that each provider's monthly spending moved through, by :func:`best_levels`.

    Months without spend are skipped and null amounts add nothing. A provider's series has
    one total per month, formed before it is gathered.
    """
    monthly = spend.groupBy(F.col("billing_npi").alias("npi"), "period").agg(F.coalesce(F.sum(cents("total_paid")), F.lit(0)).alias("cents"))
    series = monthly.groupBy("npi").agg(F.array_sort(F.collect_list(F.struct("period", "cents"))).alias("months"))
    return series.mapInArrow(_levels, "npi string, level int, first_period date, last_period date, n_months long, mean_paid double")
