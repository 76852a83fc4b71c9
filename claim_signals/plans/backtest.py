"""Testing the rule screens against what happened later."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.functions.exprs import safe_div
from claim_signals.operators.exclusions import list_date
from claim_signals.operators.screens import RULE_FLAGS, screen_all
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams
from claim_signals.sources.tables import stored

CUTOFFS = tuple(dt.date(year, 1, 1) for year in range(2020, 2025))


def screening_backtest(spend: DataFrame, providers: DataFrame, exclusions: DataFrame, cutoffs: Sequence[dt.date] = CUTOFFS,
                       params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Whether providers flagged on past spend were excluded later more often than others, per cutoff and flag type.

    The screens see only the months before the cutoff. Watched are the providers
    that billed then and were not listed yet; ``lift`` is the share of the flagged
    ones that were listed from the cutoff on, over the share of all of them.
    """
    listed = exclusions.select("npi", list_date(F.col("excl_date")).alias("listed")).where("listed is not null").groupBy("npi").agg(
        F.min("listed").alias("first"), F.max("listed").alias("last"))

    def at(cutoff: dt.date) -> DataFrame:
        past = spend.where(F.col("period") < cutoff)
        billers = past.select(F.col("billing_npi").alias("npi")).distinct().join(providers.select("npi").distinct(), "npi", "left_semi").join(listed, "npi", "left")
        later = F.coalesce(F.col("last") >= cutoff, F.lit(False))
        watched = billers.where(F.col("first").isNull() | (F.col("first") >= cutoff)).select("npi", later.cast("int").alias("later"))
        flags = screen_all(past, providers, dt.datetime.combine(cutoff, dt.time()), params=params).select("npi", "flag_type").distinct()
        everyone = watched.withColumn("flag_type", F.explode(F.array(*map(F.lit, RULE_FLAGS)))).join(
            flags.withColumn("flagged", F.lit(1)), ["npi", "flag_type"], "left")
        counted = everyone.groupBy("flag_type").agg(
            F.count("*").alias("watched"), F.sum("later").alias("watched_excluded"), F.count("flagged").alias("flagged"),
            F.coalesce(F.sum(F.col("flagged") * F.col("later")), F.lit(0)).alias("flagged_excluded"))
        return stored(counted.withColumn("cutoff", F.lit(cutoff)), "backtest")

    spark = spend.sparkSession
    every = spark.createDataFrame([(c, kind) for c in cutoffs for kind in RULE_FLAGS], "cutoff date, flag_type string")
    counts = ["watched", "watched_excluded", "flagged", "flagged_excluded"]
    found = every.join(reduce(DataFrame.unionByName, map(at, cutoffs)), ["cutoff", "flag_type"], "left").fillna(0, counts)
    lift = F.try_divide(safe_div(F.col("flagged_excluded"), F.col("flagged")), safe_div(F.col("watched_excluded"), F.col("watched")))
    return found.select("cutoff", "flag_type", *counts, lift.alias("lift"))
