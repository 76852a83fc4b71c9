"""Per-provider profiles: monthly sums, statistics, model features and totals.

All are grouped aggregates keyed by provider (and month), so Spark combines
partial sums on every executor before the shuffle, including for a provider
that bills a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.functions.exprs import money_sum, price, safe_div
from claim_signals.functions.sqltext import sql_money_sum
from claim_signals.operators.benchmarks import PEER_KEYS, with_provider
from claim_signals.sources.spend import SCOPED_SPEND_SQL


def provider_monthly(spend: DataFrame) -> DataFrame:
    """Paid, claims and beneficiaries per provider and month.

    Beneficiaries are added across codes, so they are not distinct people.
    """
    return spend.groupBy(F.col("billing_npi").alias("npi"), "period").agg(
        money_sum("total_paid").alias("monthly_paid"),
        F.sum("total_claims").cast("long").alias("monthly_claims"),
        F.sum("unique_beneficiaries").cast("long").alias("monthly_beneficiaries"),
    )


def provider_stats(monthly: DataFrame) -> DataFrame:
    """Spend volatility (sample deviation of monthly paid) and claims per beneficiary."""
    return monthly.groupBy("npi").agg(
        F.stddev_samp("monthly_paid").alias("spend_volatility"),
        safe_div(F.sum("monthly_claims"), F.sum("monthly_beneficiaries")).alias("beneficiary_ratio"),
    )


FEATURE_COLUMNS = [
    "total_paid",
    "active_months",
    "unique_codes",
    "avg_price_per_claim",
    "avg_peer_price_ratio",
    "spend_volatility",
    "beneficiary_ratio",
]


def provider_features(spend: DataFrame, providers: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Seven numeric features per provider for the anomaly model.

    The first five come from spend rows that match a peer benchmark, so
    providers without a taxonomy have no row. Missing values become 0; the
    features are not scaled (the isolation forest does not need it).
    """
    rows = with_provider(spend, providers).where(F.col("taxonomy_desc").isNotNull())
    j = rows.join(benchmarks.select(*PEER_KEYS, "avg_price_per_claim"), PEER_KEYS, "inner")
    base = j.groupBy(F.col("billing_npi").alias("npi")).agg(
        money_sum("total_paid").alias("total_paid"),
        F.size(F.collect_set("period")).cast("double").alias("active_months"),  # no more than the calendar has
        F.count_distinct("hcpcs_code").cast("double").alias("unique_codes"),
        safe_div(money_sum("total_paid"), F.sum("total_claims")).alias("avg_price_per_claim"),
        F.avg(safe_div(price(), F.col("avg_price_per_claim"))).alias("avg_peer_price_ratio"),
    )
    stats = provider_stats(provider_monthly(spend))
    out = base.join(stats, "npi", "left").select("npi", *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])
    return out.fillna(0.0, subset=FEATURE_COLUMNS)


def provider_totals(spend: DataFrame) -> DataFrame:
    """Lifetime spend profile of each provider."""
    return spend.groupBy(F.col("billing_npi").alias("npi")).agg(
        money_sum("total_paid").alias("total_paid"),
        F.sum("total_claims").cast("long").alias("total_claims"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("hcpcs_code").alias("n_codes"),
    )


def repeated_spend_grain(spend: DataFrame) -> DataFrame:
    """Provider-code-month combinations found on more than one spend row.

    Counts first collapse exact copies (all columns equal), then count per
    combination, so no group is ever gathered in one place.
    """
    copies = spend.groupBy(
        "billing_npi", "hcpcs_code", "period", "servicing_npi", "total_paid", "total_claims", "unique_beneficiaries"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    grain = copies.groupBy(F.col("billing_npi").alias("npi"), "hcpcs_code", "period").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count_distinct("servicing_npi").alias("n_servicing"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("exact_repeats"),
    )
    return grain.where(F.col("n_rows") >= 2)


PROVIDER_MONTHLY_SQL = SCOPED_SPEND_SQL + f"""
SELECT billing_npi AS npi, period, {sql_money_sum('total_paid')} AS monthly_paid,
       CAST(SUM(total_claims) AS BIGINT) AS monthly_claims,
       CAST(SUM(unique_beneficiaries) AS BIGINT) AS monthly_beneficiaries
FROM spend GROUP BY 1, 2
"""

PROVIDER_STATS_SQL = SCOPED_SPEND_SQL + f"""
, monthly AS (SELECT billing_npi AS npi, period, {sql_money_sum('total_paid')} AS paid,
                     SUM(total_claims) AS claims, SUM(unique_beneficiaries) AS benes FROM spend GROUP BY 1, 2)
SELECT npi, STDDEV_SAMP(paid) AS spend_volatility,
       CAST(SUM(claims) AS DOUBLE) / NULLIF(CAST(SUM(benes) AS DOUBLE), 0) AS beneficiary_ratio
FROM monthly GROUP BY 1
"""

PROVIDER_FEATURES_SQL = SCOPED_SPEND_SQL + f"""
, rows AS (SELECT s.*, p.taxonomy_desc FROM spend s JOIN providers p ON s.billing_npi = p.npi
           WHERE p.taxonomy_desc IS NOT NULL)
, bench AS (SELECT taxonomy_desc, period, hcpcs_code, AVG(total_paid / NULLIF(total_claims, 0)) AS mean
            FROM rows GROUP BY 1, 2, 3)
, base AS (
  SELECT r.billing_npi AS npi, {sql_money_sum('r.total_paid')} AS total_paid,
         CAST(COUNT(DISTINCT r.period) AS DOUBLE) AS active_months,
         CAST(COUNT(DISTINCT r.hcpcs_code) AS DOUBLE) AS unique_codes,
         {sql_money_sum('r.total_paid')} / NULLIF(CAST(SUM(r.total_claims) AS DOUBLE), 0) AS avg_price_per_claim,
         AVG((r.total_paid / NULLIF(r.total_claims, 0)) / NULLIF(b.mean, 0)) AS avg_peer_price_ratio
  FROM rows r JOIN bench b USING (taxonomy_desc, period, hcpcs_code) GROUP BY 1)
, monthly AS (SELECT billing_npi AS npi, period, {sql_money_sum('total_paid')} AS paid,
                     SUM(total_claims) AS claims, SUM(unique_beneficiaries) AS benes FROM spend GROUP BY 1, 2)
, stats AS (SELECT npi, STDDEV_SAMP(paid) AS vol,
                   CAST(SUM(claims) AS DOUBLE) / NULLIF(CAST(SUM(benes) AS DOUBLE), 0) AS ratio FROM monthly GROUP BY 1)
SELECT b.npi, COALESCE(b.total_paid, 0.0) AS total_paid, b.active_months, b.unique_codes,
       COALESCE(b.avg_price_per_claim, 0.0) AS avg_price_per_claim,
       COALESCE(b.avg_peer_price_ratio, 0.0) AS avg_peer_price_ratio,
       COALESCE(s.vol, 0.0) AS spend_volatility, COALESCE(s.ratio, 0.0) AS beneficiary_ratio
FROM base b LEFT JOIN stats s USING (npi)
"""

PROVIDER_TOTALS_SQL = SCOPED_SPEND_SQL + f"""
SELECT billing_npi AS npi, {sql_money_sum('total_paid')} AS total_paid, CAST(SUM(total_claims) AS BIGINT) AS total_claims,
       MIN(period) AS first_period, MAX(period) AS last_period, COUNT(*) AS n_rows,
       COUNT(DISTINCT hcpcs_code) AS n_codes
FROM spend GROUP BY 1
"""

REPEATED_SPEND_GRAIN_SQL = SCOPED_SPEND_SQL + """
, copies AS (SELECT billing_npi, hcpcs_code, period, servicing_npi, total_paid, total_claims,
                    unique_beneficiaries, COUNT(*) AS c
             FROM spend GROUP BY ALL)
SELECT billing_npi AS npi, hcpcs_code, period, CAST(SUM(c) AS BIGINT) AS n_rows,
       COUNT(DISTINCT servicing_npi) AS n_servicing, CAST(SUM(c) - COUNT(*) AS BIGINT) AS exact_repeats
FROM copies GROUP BY 1, 2, 3 HAVING SUM(c) >= 2
"""
