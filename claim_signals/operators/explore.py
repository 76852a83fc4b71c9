"""Exploratory studies of top spenders: outliers, code mix and spikes.

A cohort is a DataFrame of NPIs under study (normally the spend outliers);
it is applied with a semi join, so repeated cohort entries add nothing.
Windows here are partitioned by provider over monthly or per-code totals,
whose size is bounded by the months and codes a provider bills, never by
raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claim_signals.functions.exprs import cents, money_sum, month_text, safe_div
from claim_signals.functions.sqltext import sql_money_sum
from claim_signals.operators.benchmarks import code_benchmarks
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams
from claim_signals.sources.spend import SCOPED_SPEND_SQL


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row without a cross join.

    Each part fills its own columns and leaves the others null; a union and
    a max per column then merge them.
    """
    columns = [c for p in parts for c in p.columns]
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    aligned = [
        p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])
        for p in parts
    ]
    return reduce(DataFrame.unionByName, aligned).agg(*[F.max(c).alias(c) for c in columns])


def provider_paid(spend: DataFrame) -> DataFrame:
    """Lifetime paid per billing provider, summed exactly."""
    return spend.groupBy(F.col("billing_npi").alias("npi")).agg(
        money_sum("total_paid").alias("total_paid")
    )


def spend_outliers(spend: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Providers whose lifetime paid is more than ``spend_z`` sample deviations above the mean."""
    totals = provider_paid(spend)
    # mean and deviation over all providers as one scalar subquery
    stats = totals.agg(F.struct(F.avg("total_paid").alias("m"), F.stddev_samp("total_paid").alias("sd"))).scalar()
    mean, sd = stats.getField("m"), stats.getField("sd")
    z = F.try_divide(F.col("total_paid") - mean, sd)
    return totals.where((sd > 0) & (z > F.lit(params.spend_z))).select("npi", "total_paid", z.alias("z_score"))


def spend_overview(spend: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Total paid, distinct billing providers and the number of spend outliers."""
    head = spend.agg(
        money_sum("total_paid").alias("total_spend"),
        F.count_distinct("billing_npi").alias("billing_providers"),
    )
    outliers = spend_outliers(spend, params).agg(F.count(F.lit(1)).alias("outlier_count"))
    return one_row(head, outliers).select("total_spend", "billing_providers", "outlier_count")


def top_providers(spend: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """The ``top_n`` providers by lifetime paid and their percent of all paid."""
    totals = provider_paid(spend)
    grand = spend.agg(money_sum("total_paid")).scalar()
    order = [F.col("total_paid").desc(), F.col("npi").asc()]
    top = totals.orderBy(*order).limit(params.top_n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "npi",
        "total_paid",
        (F.lit(100.0) * F.try_divide(F.col("total_paid"), grand)).alias("pct_of_total"),
    )


def in_cohort(spend: DataFrame, cohort: DataFrame | None) -> DataFrame:
    """Spend rows whose billing NPI is in the cohort (exact text); all rows
    when no cohort is given. A semi join, so repeated entries add nothing."""
    if cohort is None:
        return spend
    ids = cohort.select(F.col("npi").alias("_cohort_npi"))
    return spend.join(ids, spend["billing_npi"] == ids["_cohort_npi"], "left_semi")


def code_mix(spend: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Per-code profile of cohort providers against county code benchmarks.

    Code benchmarks use all spend, before the cohort filter.
    """
    bench = code_benchmarks(spend).select(
        "hcpcs_code", F.col("avg_paid_per_claim").alias("benchmark_paid_per_claim")
    )
    per_code = in_cohort(spend, cohort).groupBy(F.col("billing_npi").alias("npi"), "hcpcs_code").agg(
        F.sum(cents("total_paid")).alias("_cents"),
        F.sum("total_claims").cast("long").alias("total_claims"),
        F.sum("unique_beneficiaries").cast("long").alias("total_beneficiaries"),
    )
    provider_total = F.sum("_cents").over(Window.partitionBy("npi"))
    paid = F.col("_cents").cast("double") / F.lit(100.0)
    mix = per_code.withColumn("_provider_cents", provider_total).join(bench, "hcpcs_code", "left")
    ppc = safe_div(paid, F.col("total_claims"))
    return mix.select(
        "npi",
        "hcpcs_code",
        paid.alias("total_paid"),
        "total_claims",
        "total_beneficiaries",
        ppc.alias("paid_per_claim"),
        "benchmark_paid_per_claim",
        F.try_divide(ppc, F.col("benchmark_paid_per_claim")).alias("price_ratio"),
        safe_div(F.col("_cents"), F.col("_provider_cents")).alias("spend_share"),
    )


SIGNATURE_COLUMNS = [
    "npi", "name", "hcpcs_code", "total_paid", "spend_share", "paid_per_claim", "benchmark_paid_per_claim", "price_ratio",
]


def signature_codes(mix: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Codes that dominate a provider's billing or are priced far above the county."""
    keep = (F.col("spend_share") > F.lit(params.signature_share)) | (
        (F.col("price_ratio") > F.lit(params.signature_ratio))
        & (F.col("total_paid") > F.lit(params.signature_paid_floor))
    )
    return mix.where(keep).join(providers.select("npi", "name"), "npi", "left").select(*SIGNATURE_COLUMNS)


def notable_findings(signatures: DataFrame) -> DataFrame:
    """The highest price ratio and the highest spend share among signature codes."""

    def best(column: str, finding: str) -> DataFrame:
        return (
            signatures.where(F.col(column).isNotNull())
            .orderBy(F.col(column).desc(), F.col("npi").asc(), F.col("hcpcs_code").asc())
            .limit(1)
            .select(F.lit(finding).alias("finding"), "npi", "name", "hcpcs_code", F.col(column).alias("value"))
        )

    return best("price_ratio", "highest_price_ratio").unionByName(best("spend_share", "highest_spend_share"))


def spike_series(spend: DataFrame, cohort: DataFrame | None = None,
                 params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly paid against the mean of the last ``spike_window`` observed months.

    The window counts observed months (gaps are skipped) and includes the
    current one; the mean is null until the window is full.
    """
    monthly = in_cohort(spend, cohort).groupBy(F.col("billing_npi").alias("npi"), "period").agg(
        money_sum("total_paid").alias("spend")
    )
    w = Window.partitionBy("npi").orderBy("period").rowsBetween(-(params.spike_window - 1), Window.currentRow)
    mean = F.when(F.count(F.lit(1)).over(w) == params.spike_window, F.avg("spend").over(w))
    series = monthly.withColumn("rolling_mean", mean)
    return series.withColumn("spike_factor", F.try_divide(F.col("spend"), F.col("rolling_mean"))).select(
        "npi", "period", "spend", "rolling_mean", "spike_factor"
    )


def peak_spikes(series: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Each provider's largest spike factor above ``spike_factor``; the earliest month wins a tie."""
    w = Window.partitionBy("npi").orderBy(F.col("spike_factor").desc(), F.col("period").asc())
    peaks = (
        series.where(F.col("spike_factor").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) & (F.col("spike_factor") > F.lit(params.spike_factor)))
    )
    return peaks.join(providers.select("npi", "name"), "npi", "left").select(
        "npi", "name", month_text("period").alias("spike_month"), "spike_factor", F.col("spend").alias("amount")
    )


# ------------------------------------------------------- reference SQL

_TOTALS = f"""
, totals AS (SELECT billing_npi AS npi, {sql_money_sum('total_paid')} AS total_paid FROM spend GROUP BY 1)
, stats AS (SELECT AVG(total_paid) AS mean, STDDEV_SAMP(total_paid) AS sd FROM totals)
, outliers AS (SELECT t.npi, t.total_paid, (t.total_paid - s.mean) / NULLIF(s.sd, 0) AS z_score
               FROM totals t, stats s WHERE s.sd > 0 AND (t.total_paid - s.mean) / NULLIF(s.sd, 0) > 3)
"""

SPEND_OUTLIERS_SQL = SCOPED_SPEND_SQL + _TOTALS + "SELECT npi, total_paid, z_score FROM outliers\n"

SPEND_OVERVIEW_SQL = SCOPED_SPEND_SQL + _TOTALS + f"""
SELECT (SELECT {sql_money_sum('total_paid')} FROM spend) AS total_spend,
       (SELECT COUNT(DISTINCT billing_npi) FROM spend) AS billing_providers,
       (SELECT COUNT(*) FROM outliers) AS outlier_count
"""

TOP_PROVIDERS_SQL = SCOPED_SPEND_SQL + _TOTALS + f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_paid DESC, npi) AS INTEGER) AS rank, npi, total_paid,
       100.0 * total_paid / NULLIF((SELECT {sql_money_sum('total_paid')} FROM spend), 0) AS pct_of_total
FROM totals ORDER BY total_paid DESC, npi LIMIT 10
"""

_CODE_MIX = f"""
, bench AS (SELECT hcpcs_code, {sql_money_sum('total_paid')} / NULLIF(CAST(SUM(total_claims) AS DOUBLE), 0) AS b
            FROM spend GROUP BY 1)
, per_code AS (
  SELECT billing_npi AS npi, hcpcs_code, SUM(CAST(round(total_paid * 100) AS BIGINT)) AS c,
         CAST(SUM(total_claims) AS BIGINT) AS total_claims, CAST(SUM(unique_beneficiaries) AS BIGINT) AS total_beneficiaries
  FROM spend WHERE billing_npi IN (SELECT npi FROM cohort_ids) GROUP BY 1, 2)
, mix AS (
  SELECT p.npi, p.hcpcs_code, CAST(p.c AS DOUBLE) / 100.0 AS total_paid, p.total_claims, p.total_beneficiaries,
         (CAST(p.c AS DOUBLE) / 100.0) / NULLIF(CAST(p.total_claims AS DOUBLE), 0) AS paid_per_claim,
         bench.b AS benchmark_paid_per_claim,
         ((CAST(p.c AS DOUBLE) / 100.0) / NULLIF(CAST(p.total_claims AS DOUBLE), 0)) / NULLIF(bench.b, 0) AS price_ratio,
         CAST(p.c AS DOUBLE) / NULLIF(CAST(SUM(p.c) OVER (PARTITION BY p.npi) AS DOUBLE), 0) AS spend_share
  FROM per_code p LEFT JOIN bench USING (hcpcs_code))
, sig AS (
  SELECT m.npi, pr.name, m.hcpcs_code, m.total_paid, m.spend_share, m.paid_per_claim,
         m.benchmark_paid_per_claim, m.price_ratio
  FROM mix m LEFT JOIN providers pr ON pr.npi = m.npi
  WHERE m.spend_share > 0.2 OR (m.price_ratio > 2.0 AND m.total_paid > 10000))
"""

CODE_MIX_SQL = SCOPED_SPEND_SQL + ", cohort_ids AS (SELECT npi FROM cohort)" + _CODE_MIX + "SELECT * FROM mix\n"

SIGNATURE_CODES_SQL = SCOPED_SPEND_SQL + ", cohort_ids AS (SELECT npi FROM cohort)" + _CODE_MIX + "SELECT * FROM sig\n"

_FINDINGS = """
SELECT * FROM (SELECT 'highest_price_ratio' AS finding, npi, name, hcpcs_code, price_ratio AS value FROM sig
               WHERE price_ratio IS NOT NULL ORDER BY price_ratio DESC, npi, hcpcs_code LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'highest_spend_share' AS finding, npi, name, hcpcs_code, spend_share AS value FROM sig
               WHERE spend_share IS NOT NULL ORDER BY spend_share DESC, npi, hcpcs_code LIMIT 1)
"""

NOTABLE_FINDINGS_SQL = SCOPED_SPEND_SQL + ", cohort_ids AS (SELECT npi FROM cohort)" + _CODE_MIX + _FINDINGS

CODE_STUDY_SQL = (
    SCOPED_SPEND_SQL + _TOTALS + ", cohort_ids AS (SELECT npi FROM outliers)" + _CODE_MIX
    + "SELECT * FROM sig ORDER BY total_paid DESC, npi, hcpcs_code\n"
)

_SPIKES = f"""
, monthly AS (SELECT billing_npi AS npi, period, {sql_money_sum('total_paid')} AS spend
              FROM spend WHERE billing_npi IN (SELECT npi FROM cohort_ids) GROUP BY 1, 2)
, series AS (
  SELECT npi, period, spend,
         CASE WHEN COUNT(*) OVER w = 6 THEN AVG(spend) OVER w END AS rolling_mean
  FROM monthly WINDOW w AS (PARTITION BY npi ORDER BY period ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
, factors AS (SELECT *, spend / NULLIF(rolling_mean, 0) AS spike_factor FROM series)
, peaks AS (
  SELECT f.npi, p.name, strftime(f.period, '%Y-%m') AS spike_month, f.spike_factor, f.spend AS amount
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY npi ORDER BY spike_factor DESC, period) AS rn
        FROM factors WHERE spike_factor IS NOT NULL) f
  LEFT JOIN providers p ON p.npi = f.npi
  WHERE f.rn = 1 AND f.spike_factor > 2.0)
"""

SPIKE_SERIES_SQL = (
    SCOPED_SPEND_SQL + ", cohort_ids AS (SELECT npi FROM cohort)" + _SPIKES
    + "SELECT npi, period, spend, rolling_mean, spike_factor FROM factors\n"
)

PEAK_SPIKES_SQL = SCOPED_SPEND_SQL + ", cohort_ids AS (SELECT npi FROM cohort)" + _SPIKES + "SELECT * FROM peaks\n"

SPIKE_STUDY_SQL = (
    SCOPED_SPEND_SQL + _TOTALS + ", cohort_ids AS (SELECT npi FROM outliers)" + _SPIKES
    + "SELECT * FROM peaks ORDER BY spike_factor DESC, npi\n"
)
