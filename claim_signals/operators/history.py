"""How reviews of providers changed from one screening run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claim_signals.functions.exprs import cents
from claim_signals.functions.ranks import numbered
from claim_signals.sources.spend import SCOPED_SPEND_SQL


def provider_risk_history(flags: DataFrame, spend: DataFrame, providers: DataFrame) -> DataFrame:
    """Flags, rank and lifetime paid of every provider that was ever flagged, over successive runs.

    Each day on which flags were raised is a run, whose flags replace those of
    the run before. A provider's rank in a run goes by its flags, then by what it was
    paid in the months before, then by its id; a provider without flags has
    none. Successive runs with equal figures make one row. A provider's
    periods cover all runs, those before its first flag included.
    """
    days = flags.select(F.to_date("detected_at").alias("run")).where("run is not null")
    counts = (
        flags.select("npi", F.to_date("detected_at").alias("run")).where("run is not null").groupBy("npi", "run").agg(F.count("*").alias("flag_count"))
        .join(providers.select("npi"), "npi", "left_semi")
    )
    ids = counts.select("npi").distinct()
    runs = days.agg(F.array_sort(F.collect_set("run")))  # one value per run, not per flag
    grid = ids.select("npi", F.explode(runs.scalar()).alias("run")).join(counts, ["npi", "run"], "left").fillna(0, ["flag_count"])

    # A run stands before the spend of its own month, so the sum up to it holds the months before.
    monthly = spend.groupBy(F.col("billing_npi").alias("npi"), F.col("period").alias("month")).agg(F.sum(cents("total_paid")).alias("cents")).join(ids, "npi", "left_semi")
    both = grid.select("npi", F.trunc("run", "month").alias("month"), "run", "flag_count", F.lit(0).cast("long").alias("cents")).unionByName(
        monthly.select("npi", "month", F.lit(None).cast("date").alias("run"), F.lit(None).cast("long").alias("flag_count"), "cents"))
    so_far = F.coalesce(F.sum("cents").over(Window.partitionBy("npi").orderBy("month", F.col("run").isNull(), "run")), F.lit(0))
    state = both.withColumn("paid", so_far).where("run is not null").select("npi", "run", "flag_count", "paid")

    ranked = numbered(state.where("flag_count > 0"), "run", [F.desc("flag_count"), F.desc("paid"), F.asc("npi")]).select("npi", "run", "rank")
    figures = state.join(ranked, ["npi", "run"], "left")
    w = Window.partitionBy("npi").orderBy("run")
    same = F.lag(F.struct("flag_count", "rank", "paid")).over(w).eqNullSafe(F.struct("flag_count", "rank", "paid"))
    periods = figures.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_period", F.sum("_new").over(w))
    return periods.groupBy("npi", "_period", "flag_count", "rank", "paid").agg(
        F.min("run").alias("first_run"), F.max("run").alias("last_run"), F.count("*").alias("n_runs"),
    ).select("npi", "first_run", "last_run", "n_runs", "flag_count", "rank", (F.col("paid").cast("double") / 100.0).alias("total_paid"))


PROVIDER_RISK_HISTORY_SQL = SCOPED_SPEND_SQL + """
, f AS (SELECT npi, CAST(detected_at AS DATE) AS run FROM risk_flags)
, runs AS (SELECT DISTINCT run FROM f)
, ids AS (SELECT DISTINCT npi FROM f WHERE npi IN (SELECT npi FROM providers))
, figures AS (
  SELECT i.npi, r.run, (SELECT COUNT(*) FROM f WHERE f.npi = i.npi AND f.run = r.run) AS flag_count,
         (SELECT COALESCE(SUM(CAST(round(total_paid * 100) AS BIGINT)), 0) FROM spend s
          WHERE s.billing_npi = i.npi AND s.period < date_trunc('month', r.run)) AS cents
  FROM ids i, runs r)
, ranked AS (
  SELECT *, CASE WHEN flag_count > 0 THEN ROW_NUMBER() OVER (PARTITION BY run, flag_count > 0 ORDER BY flag_count DESC, cents DESC, npi) END AS rank
  FROM figures)
, marked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY npi ORDER BY run)
            - ROW_NUMBER() OVER (PARTITION BY npi, flag_count, rank, cents ORDER BY run) AS stretch
  FROM ranked)
SELECT npi, MIN(run) AS first_run, MAX(run) AS last_run, COUNT(*) AS n_runs, flag_count, CAST(rank AS INTEGER) AS rank,
       CAST(cents AS DOUBLE) / 100.0 AS total_paid
FROM marked GROUP BY npi, stretch, flag_count, rank, cents
"""
