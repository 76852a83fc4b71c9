"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as a distributed job.

* **Sample.** Tree ``t`` is grown on the ``psi`` rows with the smallest
  hash of ``(seed, t, npi)``. Each row is routed only to the trees whose
  hash falls under a cutoff sized for about four times ``psi`` rows per
  tree, so the fitting shuffle holds ``~4 * psi * n_trees`` rows however
  large the feature table is.
* **Fit.** ``groupBy(tree_id).applyInPandas`` grows one tree per group
  (at most a few thousand rows) with a generator seeded by ``(seed, t)``.
* **Score.** The forest has at most ``n_trees * (2 * psi - 1)`` nodes, a
  bound that does not grow with the data, so it is broadcast and every
  partition is scored with vectorised NumPy in ``mapInPandas``.
* **Cut.** Rows scoring strictly above the ``1 - contamination`` quantile
  (a mergeable sketch, never a global sort) are outliers.

The result does not depend on row order or partitioning for a fixed seed.
"""

from __future__ import annotations

import math

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.operators.features import FEATURE_COLUMNS
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams
from claim_signals.sources.tables import storage_root

ML_FLAG = "ML_ISOLATION_FOREST"
ML_REASON = "Provider profile is isolated from its peers by the anomaly model; a lead for review"

EULER_GAMMA = 0.5772156649015329
HASH_SPACE = float(2**53)
QUANTILE_ACCURACY = 100_000

# Tree growing and scoring run in Python workers; shipping this module's
# functions by value lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREE_SCHEMA = (
    "tree_id int, node_id int, feature int, threshold double, left_child int, right_child int, "
    "size long, sample_size long"
)


def average_path_length(m):
    """Average path length of an unsuccessful search in a binary search tree of ``m`` points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _uniform(seed: int, tree, npi) -> "F.Column":
    """A value in [0, 1) fixed by (seed, tree, npi)."""
    return F.pmod(F.xxhash64(F.lit(seed), tree, npi), F.lit(2**53)).cast("double") / F.lit(HASH_SPACE)


def _grow(pdf: pd.DataFrame, columns: list[str], psi: int, seed: int) -> pd.DataFrame:
    tree_id = int(pdf["tree_id"].iloc[0])
    sample = pdf.sort_values(["_u", "npi"], kind="mergesort").head(psi)
    x = sample[columns].to_numpy(dtype=float)
    rng = np.random.default_rng([seed, tree_id])
    max_depth = max(1, math.ceil(math.log2(max(psi, 2))))
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([-1, np.nan, -1, -1, len(idx)])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return node_id
        feature = int(rng.choice(usable))
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = sub[:, feature] < threshold
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id][:4] = [feature, threshold, left, right]
        return node_id

    build(np.arange(len(x)), 0)
    arr = np.array(nodes, dtype=object)
    return pd.DataFrame(
        {
            "tree_id": tree_id,
            "node_id": np.arange(len(nodes), dtype=np.int32),
            "feature": arr[:, 0].astype(np.int32),
            "threshold": arr[:, 1].astype(float),
            "left_child": arr[:, 2].astype(np.int32),
            "right_child": arr[:, 3].astype(np.int32),
            "size": arr[:, 4].astype(np.int64),
            "sample_size": np.int64(len(x)),
        }
    )


def fit_forest(features: DataFrame, columns: list[str], n_rows: int, params: ScreeningParams) -> pd.DataFrame:
    """Grow the trees on executors and return the (size-bounded) node table."""
    psi = min(params.sample_size, n_rows)
    seed, n_trees = params.seed, params.n_trees
    factor = 4.0
    while True:
        keep = min(1.0, factor * psi / n_rows)
        trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: _uniform(seed, t, F.col("npi")) < F.lit(keep))
        routed = features.select("npi", *columns, F.explode(trees).alias("tree_id")).withColumn(
            "_u", _uniform(seed, F.col("tree_id"), F.col("npi"))
        )
        nodes = (
            routed.groupBy("tree_id")
            .applyInPandas(lambda pdf: _grow(pdf, columns, psi, seed), TREE_SCHEMA)
            .toPandas()
        )
        grown = nodes.groupby("tree_id")["sample_size"].first() if len(nodes) else pd.Series(dtype=int)
        complete = len(grown) == n_trees and bool((grown >= psi).all())
        if complete or keep >= 1.0:
            return nodes
        factor *= 4.0


def _pack(nodes: pd.DataFrame) -> list[tuple]:
    packed = []
    for _, t in nodes.sort_values(["tree_id", "node_id"]).groupby("tree_id", sort=True):
        packed.append(
            (
                t["feature"].to_numpy(np.int64),
                t["threshold"].to_numpy(float),
                t["left_child"].to_numpy(np.int64),
                t["right_child"].to_numpy(np.int64),
                average_path_length(t["size"].to_numpy(float)),
            )
        )
    return packed


def _score_batches(batches, columns, forest_bc, c_psi):
    for pdf in batches:
        x = pdf[columns].to_numpy(dtype=float)
        total = np.zeros(len(x))
        trees = forest_bc.value
        for feature, threshold, left, right, leaf_c in trees:
            node = np.zeros(len(x), dtype=np.int64)
            depth = np.zeros(len(x))
            active = np.ones(len(x), dtype=bool)
            while active.any():
                idx = np.flatnonzero(active)
                f = feature[node[idx]]
                inner = f >= 0
                done = idx[~inner]
                active[done] = False
                idx, f = idx[inner], f[inner]
                if idx.size == 0:
                    break
                go_left = x[idx, f] < threshold[node[idx]]
                node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
                depth[idx] += 1.0
            total += depth + leaf_c[node]
        mean_path = total / max(len(trees), 1)
        score = np.power(2.0, -mean_path / c_psi) if c_psi > 0 else np.full(len(x), 0.5)
        yield pd.DataFrame({"npi": pdf["npi"], "anomaly_score": score})


def isolation_forest(features: DataFrame, columns: list[str] | None = None,
                     params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Score every feature row and label the most isolated ``contamination`` share.

    Returns ``(npi, anomaly_score, is_outlier)``; scores lie in (0, 1] and a
    larger score means more isolated.
    """
    columns = list(columns or FEATURE_COLUMNS)
    spark = features.sparkSession
    storage_root(spark)
    features = features.select("npi", *[F.col(c).cast("double").alias(c) for c in columns]).checkpoint(eager=True)
    n_rows = features.count()
    if n_rows < 2:
        return features.select("npi", F.lit(0.5).alias("anomaly_score"), F.lit(False).alias("is_outlier"))
    psi = min(params.sample_size, n_rows)
    nodes = fit_forest(features, columns, n_rows, params)
    # a binary tree on psi rows has at most 2 * psi - 1 nodes: the broadcast
    # size is fixed by the parameters, whatever the size of the data
    max_nodes = params.n_trees * (2 * psi - 1)
    if len(nodes) > max_nodes:
        raise RuntimeError(f"forest has {len(nodes)} nodes, above the bound of {max_nodes}")
    forest_bc = spark.sparkContext.broadcast(_pack(nodes))
    c_psi = float(average_path_length([psi])[0])
    scored = features.mapInPandas(
        lambda it: _score_batches(it, columns, forest_bc, c_psi), "npi string, anomaly_score double"
    ).checkpoint(eager=True)  # scored once, for the cut and for the result
    # the cut is a scalar subquery over the same scores, so nothing is collected
    cut = scored.agg(F.percentile_approx("anomaly_score", 1.0 - params.contamination, QUANTILE_ACCURACY)).scalar()
    return scored.select("npi", "anomaly_score", (F.col("anomaly_score") > cut).alias("is_outlier"))


def ml_flags(scored: DataFrame) -> DataFrame:
    """One model flag per outlier, with a constant neutral reason."""
    return scored.where(F.col("is_outlier")).select(
        "npi",
        F.lit(ML_FLAG).alias("flag_type"),
        F.lit(1.0).alias("flag_score"),
        F.lit(ML_REASON).alias("reason"),
    )
