"""Screening plans: rule flags, review leaderboard and the model step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claim_signals import schemas
from claim_signals.functions.exprs import money_sum, run_time
from claim_signals.operators import forest
from claim_signals.operators.benchmarks import peer_benchmarks
from claim_signals.operators.features import provider_features
from claim_signals.operators.screens import RULE_FLAGS, screen_all
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams

ML_FLAG = forest.ML_FLAG


def review_priorities(spend: DataFrame, providers: DataFrame, as_of: dt.datetime,
                      params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Which providers to review first, ranked on freshly raised rule flags.

    Flags and spend are each totalled per provider before they meet, so
    neither multiplies the other; the top of the list is taken with a
    distributed top-k before ranks are numbered.
    """
    flags = screen_all(spend, providers, as_of, params=params)
    counts = flags.groupBy("npi").agg(F.count(F.lit(1)).alias("flag_count"))
    totals = spend.groupBy(F.col("billing_npi").alias("npi")).agg(
        money_sum("total_paid").alias("total_spend")
    )
    board = (
        counts.join(providers.select("npi", "name", "taxonomy_desc", "risk_score"), "npi", "inner")
        .join(totals, "npi", "left")
        .withColumn("total_spend", F.coalesce(F.col("total_spend"), F.lit(0.0)))
    )
    order = [F.col("flag_count").desc(), F.col("total_spend").desc(), F.col("npi").asc()]
    top = board.orderBy(*order).limit(params.leaderboard_size)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "npi", "name", "taxonomy_desc", "flag_count", "risk_score", "total_spend",
    )


def ml_screening(spend: DataFrame, providers: DataFrame, as_of: dt.datetime,
                 benchmarks: DataFrame | None = None, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Model flags: features, isolation forest scores, one flag per outlier."""
    bench = benchmarks if benchmarks is not None else peer_benchmarks(spend, providers)
    features = provider_features(spend, providers, bench)
    scored = forest.isolation_forest(features, forest.FEATURE_COLUMNS, params)
    return forest.ml_flags(scored).withColumn("detected_at", run_time(as_of))


def replace_model_flags(existing: DataFrame, model_flags: DataFrame) -> DataFrame:
    """The flags table with every earlier model flag replaced by ``model_flags``."""
    kept = existing.where(F.col("flag_type").isNull() | (F.col("flag_type") != F.lit(ML_FLAG)))
    return kept.select(*schemas.FLAG_COLUMNS).unionByName(model_flags.select(*schemas.FLAG_COLUMNS))


def flag_changes(stored_flags: DataFrame, fresh_flags: DataFrame) -> DataFrame:
    """Which flags of earlier runs a new run of the rule screens adds (``new``), keeps (``kept``) or no longer raises (``withdrawn``).

    Flags are compared by provider and type; scores, reasons and run times
    play no part. Stored flags without an NPI and those of other types, such
    as the model's, are left out.
    """
    rules = stored_flags.where(F.col("npi").isNotNull() & F.col("flag_type").isin(*RULE_FLAGS))
    both = rules.select("npi", "flag_type", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        fresh_flags.select("npi", "flag_type", F.lit(0).alias("old"), F.lit(1).alias("new")))
    counts = both.groupBy("npi", "flag_type").agg(F.sum("old").alias("stored_rows"), F.sum("new").alias("fresh_rows"))
    change = F.when(F.col("stored_rows") == 0, "new").when(F.col("fresh_rows") == 0, "withdrawn").otherwise("kept")
    return counts.withColumn("change", change)
