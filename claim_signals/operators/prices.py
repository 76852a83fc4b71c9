"""Prices beyond the screen of a single month: small peer groups, and the money paid above peers' prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.functions.exprs import cents, price, safe_div
from claim_signals.operators.benchmarks import PEER_KEYS, min_rows_for_z, with_provider
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams
from claim_signals.sources.spend import SCOPED_SPEND_SQL
from claim_signals.sources.tables import stored

#: Groups that a row is compared with, the first that is large enough: its peer group, all months of it, all specialties too.
GROUPS = {"month": PEER_KEYS, "specialty": ["taxonomy_desc", "hcpcs_code"], "code": ["hcpcs_code"]}


def small_group_prices(spend: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Spend rows priced far above their group's mean, also where the peer group of the month is too small to tell.

    A row is compared with the first of ``GROUPS`` that has enough prices for one of
    them to stand out (:func:`min_rows_for_z`) and enough providers. Groups
    include the row itself. Only rows above the paid floor are joined with the groups.
    """
    used = ["billing_npi", "period", "hcpcs_code", "total_paid", "total_claims", "taxonomy_desc"]
    rows = stored(with_provider(spend, providers).where(F.col("taxonomy_desc").isNotNull()).select(*used), "priced_rows")
    found = rows.where(F.col("total_paid") > params.price_paid_floor).withColumn("price", price()).where("price is not null")
    for basis, keys in GROUPS.items():
        stats = rows.groupBy(*keys).agg(
            F.count(price()).alias("prices"), F.count_distinct("billing_npi").alias("billers"), F.avg(price()).alias("mean"), F.stddev_samp(price()).alias("deviation"))
        large = stats.where((F.col("prices") >= min_rows_for_z(params.price_z)) & (F.col("billers") >= params.price_min_peers))
        found = found.join(large.select(*keys, F.struct(F.lit(basis).alias("basis"), "mean", "deviation").alias(f"_{basis}")), keys, "left")
    group = F.coalesce(*(f"_{basis}" for basis in GROUPS))
    above = F.col("price") - group["mean"]
    return found.where(above > params.price_z * group["deviation"]).select(
        F.col("billing_npi").alias("npi"), "hcpcs_code", "period", group["basis"].alias("basis"), "price", group["mean"].alias("peer_price"),
        F.try_divide(above, group["deviation"]).alias("flag_score"))


def excess_payments(spend: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """What each provider was paid beyond its peers' prices, and the code that contributes most.

    A row's expected amount is its claims at the mean price of its peer group; rows
    without a price and groups with too few providers are left out. Spend is summed up
    by provider, month and code before it meets the groups' prices, so no provider
    is gathered. Among codes with an equal excess, by the cent, the smallest is named.
    """
    rows = with_provider(spend, providers).where(F.col("taxonomy_desc").isNotNull())
    each = stored(rows.groupBy("billing_npi", *PEER_KEYS).agg(
        F.sum(F.when(price().isNotNull(), cents("total_paid"))).alias("cents"), F.sum(F.when(price().isNotNull(), F.col("total_claims"))).alias("claims"),
        F.sum(price()).alias("price_sum"), F.count(price()).alias("prices")), "provider_months")
    groups = each.groupBy(*PEER_KEYS).agg(
        safe_div(F.sum("price_sum"), F.sum("prices")).alias("mean"), F.count("*").alias("billers")).where(F.col("billers") >= params.price_min_peers)
    by_code = each.where("prices > 0").join(groups, PEER_KEYS).groupBy(F.col("billing_npi").alias("npi"), "hcpcs_code").agg(
        F.sum("cents").alias("cents"), F.sum(F.col("claims") * F.col("mean")).alias("expected"))
    excess = F.col("cents") / 100.0 - F.col("expected")
    top = F.min(F.struct((-F.round(100 * excess)).alias("order"), "hcpcs_code", excess.alias("excess")))
    total = by_code.groupBy("npi").agg((F.sum("cents") / 100.0).alias("total_paid"), F.sum("expected").alias("expected_paid"), top.alias("top"))
    return total.select("npi", "total_paid", "expected_paid", (F.col("total_paid") - F.col("expected_paid")).alias("excess_paid"),
                        F.col("top.hcpcs_code").alias("top_code"), F.col("top.excess").alias("top_code_excess"))


_PRICED = SCOPED_SPEND_SQL + """
, r AS (SELECT s.*, p.taxonomy_desc, s.total_paid / NULLIF(s.total_claims, 0) AS price
        FROM spend s JOIN providers p ON s.billing_npi = p.npi WHERE p.taxonomy_desc IS NOT NULL)
"""

SMALL_GROUP_PRICES_SQL = _PRICED + """
, m AS (SELECT taxonomy_desc, period, hcpcs_code, AVG(price) AS mean, STDDEV_SAMP(price) AS sd FROM r GROUP BY ALL
        HAVING COUNT(price) >= 27 AND COUNT(DISTINCT billing_npi) >= 3)
, t AS (SELECT taxonomy_desc, hcpcs_code, AVG(price) AS mean, STDDEV_SAMP(price) AS sd FROM r GROUP BY ALL
        HAVING COUNT(price) >= 27 AND COUNT(DISTINCT billing_npi) >= 3)
, c AS (SELECT hcpcs_code, AVG(price) AS mean, STDDEV_SAMP(price) AS sd FROM r GROUP BY ALL
        HAVING COUNT(price) >= 27 AND COUNT(DISTINCT billing_npi) >= 3)
, j AS (SELECT r.*, CASE WHEN m.mean IS NOT NULL THEN 'month' WHEN t.mean IS NOT NULL THEN 'specialty' ELSE 'code' END AS basis,
               COALESCE(m.mean, t.mean, c.mean) AS mean, COALESCE(m.sd, t.sd, c.sd) AS sd
        FROM r LEFT JOIN m USING (taxonomy_desc, period, hcpcs_code) LEFT JOIN t USING (taxonomy_desc, hcpcs_code) LEFT JOIN c USING (hcpcs_code))
SELECT billing_npi AS npi, hcpcs_code, period, basis, price, mean AS peer_price, (price - mean) / NULLIF(sd, 0) AS flag_score
FROM j WHERE total_paid > 20000 AND price - mean > 5 * sd
"""

EXCESS_PAYMENTS_SQL = _PRICED + """
, g AS (SELECT taxonomy_desc, period, hcpcs_code, AVG(price) AS mean FROM r GROUP BY ALL HAVING COUNT(DISTINCT billing_npi) >= 3)
, c AS (SELECT billing_npi AS npi, hcpcs_code, SUM(CAST(round(total_paid * 100) AS BIGINT)) / 100.0 AS paid, SUM(total_claims * mean) AS expected
        FROM r JOIN g USING (taxonomy_desc, period, hcpcs_code) WHERE price IS NOT NULL GROUP BY ALL)
, o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY npi ORDER BY round(100 * (paid - expected)) DESC, hcpcs_code) AS place FROM c)
SELECT npi, SUM(paid) AS total_paid, SUM(expected) AS expected_paid, SUM(paid) - SUM(expected) AS excess_paid,
       MAX(CASE WHEN place = 1 THEN hcpcs_code END) AS top_code, MAX(CASE WHEN place = 1 THEN paid - expected END) AS top_code_excess
FROM o GROUP BY npi
"""
