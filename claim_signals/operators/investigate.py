"""Investigation queries over the stored tables: headline, leaderboards,
trends, review dossiers, research leads and key checks.

Flags and spend are always totalled per provider before they meet, so a
provider's flag count never multiplies its spend or the other way round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claim_signals import schemas
from claim_signals.functions.exprs import money_sum, percent_encode
from claim_signals.functions.sqltext import sql_money_sum
from claim_signals.operators.explore import in_cohort, one_row
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams
from claim_signals.sources.spend import SCOPED_SPEND_SQL

# Web search used for research links; the query is appended percent-encoded.
SEARCH_URL = "https://www.google.com/search?q="


def _paid_by_provider(spend: DataFrame, name: str = "total_spend") -> DataFrame:
    return spend.groupBy(F.col("billing_npi").alias("npi")).agg(
        money_sum("total_paid").alias(name)
    )


def _flag_counts(flags: DataFrame) -> DataFrame:
    return flags.where(F.col("npi").isNotNull()).groupBy("npi").agg(F.count(F.lit(1)).alias("flag_count"))


def summary(spend: DataFrame, providers: DataFrame, flags: DataFrame) -> DataFrame:
    """Total in-scope spend, provider rows and stored flag rows, as one row."""
    return one_row(
        spend.agg(money_sum("total_paid").alias("total_spend")),
        providers.agg(F.count(F.lit(1)).alias("total_providers")),
        flags.agg(F.count(F.lit(1)).alias("total_flags")),
    )


def flagged_providers(providers: DataFrame, flags: DataFrame, spend: DataFrame,
                      params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Providers with stored flags, by flag rows then lifetime spend (0 when none)."""
    board = (
        _flag_counts(flags)
        .join(providers.select("npi", "name", "taxonomy_desc", "risk_score"), "npi", "inner")
        .join(_paid_by_provider(spend), "npi", "left")
        .withColumn("total_spend", F.coalesce(F.col("total_spend"), F.lit(0.0)))
    )
    return board.orderBy(F.col("flag_count").desc(), F.col("total_spend").desc(), F.col("npi").asc()).limit(
        params.leaderboard_size
    ).select("npi", "name", "taxonomy_desc", "flag_count", "risk_score", "total_spend")


def spend_trend(spend: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Paid per observed month of each cohort provider, by provider then month."""
    return (
        in_cohort(spend, cohort)
        .groupBy(F.col("billing_npi").alias("npi"), "period")
        .agg(money_sum("total_paid").alias("spend"))
        .orderBy("npi", "period")
    )


FLAG_ITEM = T.ArrayType(
    T.StructType(
        [
            T.StructField("flag_type", T.StringType()),
            T.StructField("flag_score", T.DoubleType()),
            T.StructField("reason", T.StringType()),
            T.StructField("detected_at", T.TimestampNTZType()),
        ]
    )
)
TREND_ITEM = T.ArrayType(
    T.StructType([T.StructField("period", T.DateType()), T.StructField("spend", T.DoubleType())])
)


def provider_dossiers(providers: DataFrame, flags: DataFrame, spend: DataFrame, cohort: DataFrame) -> DataFrame:
    """Review record of each cohort provider: stored details, flags and monthly trend.

    Flags and spend are cut to the cohort before they are gathered, and the
    trend is gathered after monthly totals, so an array holds at most one
    element per month.
    """
    people = providers.join(cohort.select("npi").distinct(), "npi", "left_semi")
    ids = people.select("npi")
    flag_lists = (
        flags.join(ids, "npi", "left_semi")
        .groupBy("npi")
        .agg(F.sort_array(F.collect_list(F.struct("detected_at", "flag_type", "flag_score", "reason"))).alias("_f"))
        .select(
            "npi",
            F.transform(
                "_f",
                lambda x: F.struct(
                    x["flag_type"].alias("flag_type"),
                    x["flag_score"].alias("flag_score"),
                    x["reason"].alias("reason"),
                    x["detected_at"].alias("detected_at"),
                ),
            ).alias("flags"),
        )
    )
    paid = spend.join(ids.withColumnRenamed("npi", "billing_npi"), "billing_npi", "left_semi")
    monthly = paid.groupBy(F.col("billing_npi").alias("npi"), "period").agg(
        F.coalesce(money_sum("total_paid"), F.lit(0.0)).alias("spend")
    )
    trends = monthly.groupBy("npi").agg(F.sort_array(F.collect_list(F.struct("period", "spend"))).alias("spend_trend"))
    out = (
        people.select(*schemas.PROVIDER_COLUMNS)
        .join(flag_lists, "npi", "left")
        .join(trends, "npi", "left")
        .withColumn("flags", F.coalesce(F.col("flags"), F.array().cast(FLAG_ITEM)))
        .withColumn("spend_trend", F.coalesce(F.col("spend_trend"), F.array().cast(TREND_ITEM)))
    )
    return out.withColumn(
        "total_spend", F.aggregate("spend_trend", F.lit(0.0), lambda acc, x: acc + x["spend"])
    ).withColumn("n_months", F.size("spend_trend"))


def research_leads(providers: DataFrame, flags: DataFrame, spend: DataFrame,
                   params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Top flagged providers with their official, mailing address and a search link."""
    board = (
        _flag_counts(flags)
        .join(providers, "npi", "inner")
        .join(_paid_by_provider(spend), "npi", "left")
    )
    official = F.col("auth_official_name")
    url = F.when(
        official.isNotNull() & (official != F.lit("")),
        F.concat(F.lit(SEARCH_URL), percent_encode(official), F.lit("+"), percent_encode(F.coalesce(F.col("name"), F.lit("")))),
    )
    top = board.orderBy(
        F.col("flag_count").desc(), F.col("total_spend").desc_nulls_last(), F.col("npi").asc()
    ).limit(params.leads_size)
    return top.select(
        "npi", "name", official.alias("official"), F.col("auth_official_title").alias("title"),
        "mailing_address", "flag_count", "total_spend", url.alias("search_url"),
    )


def flag_digest(flags: DataFrame) -> DataFrame:
    """Stored flags rolled up per provider and flag type, for triage across runs.

    Repeated screening runs append flags; the digest shows how often each kind
    was raised, when first and last, and its largest score.
    """
    return flags.where(F.col("npi").isNotNull()).groupBy("npi", "flag_type").agg(
        F.count(F.lit(1)).alias("n_flags"),
        F.min("detected_at").alias("first_detected"),
        F.max("detected_at").alias("last_detected"),
        F.max("flag_score").alias("max_score"),
    )


def listed_ids(exclusions: DataFrame) -> DataFrame:
    """Exclusion rows that carry a usable NPI (not null and not '0')."""
    return exclusions.where(F.col("npi").isNotNull() & (F.col("npi") != F.lit("0")))


def exclusion_matches(providers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Providers whose NPI is on the exclusion list, with listing count and latest date."""
    listed = listed_ids(exclusions).groupBy("npi").agg(
        F.count(F.lit(1)).alias("listed_rows"), F.max("excl_date").alias("latest_excl_date")
    )
    return providers.select("npi", "name").join(listed, "npi", "inner")


def _dated(c: str):
    """A real list date: not null, not empty and not the all-zero placeholder."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit("")) & (F.col(c) != F.lit("00000000"))


def exclusion_reinstatements(providers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Listed providers whose listing carries a reinstatement or waiver date.

    The exclusion marker is never cleared automatically, so these are the
    marks a reviewer may need to revisit. One row per provider with at least
    one such listing.
    """
    listed = listed_ids(exclusions).groupBy("npi").agg(
        F.count(F.lit(1)).alias("listed_rows"),
        F.count_if(_dated("rein_date")).alias("reinstated_rows"),
        F.count_if(_dated("waiver_date")).alias("waived_rows"),
        F.max(F.when(_dated("rein_date"), F.col("rein_date"))).alias("latest_rein_date"),
        F.max(F.when(_dated("waiver_date"), F.col("waiver_date"))).alias("latest_waiver_date"),
    )
    return (
        providers.select("npi", "name", "is_excluded")
        .join(listed, "npi", "inner")
        .where((F.col("reinstated_rows") > 0) | (F.col("waived_rows") > 0))
    )


def check_integrity(providers: DataFrame, spend_ids: DataFrame, flags: DataFrame) -> DataFrame:
    """Key violations: null or repeated provider ids, spend or flags without a provider.

    ``spend_ids`` has one ``npi`` column holding the billing NPI of every spend row.
    """
    known = providers.select("npi").where(F.col("npi").isNotNull()).distinct()
    null_ids = providers.where(F.col("npi").isNull()).agg(F.count(F.lit(1)).alias("n_rows")).where(
        F.col("n_rows") > 0
    ).select(F.lit("null_provider_npi").alias("check"), F.lit(None).cast("string").alias("npi"), "n_rows")
    dupes = (
        providers.where(F.col("npi").isNotNull()).groupBy("npi").agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit("duplicate_provider_npi").alias("check"), "npi", "n_rows")
    )

    def orphans(ids: DataFrame, check: str) -> DataFrame:
        counts = ids.where(F.col("npi").isNotNull()).groupBy("npi").agg(F.count(F.lit(1)).alias("n_rows"))
        return counts.join(known, "npi", "left_anti").select(F.lit(check).alias("check"), "npi", "n_rows")

    parts = [null_ids, dupes, orphans(spend_ids, "spend_without_provider"), orphans(flags.select("npi"), "flag_without_provider")]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------- reference SQL

SUMMARY_SQL = SCOPED_SPEND_SQL + f"""
SELECT (SELECT {sql_money_sum('total_paid')} FROM spend) AS total_spend,
       (SELECT COUNT(*) FROM providers) AS total_providers,
       (SELECT COUNT(*) FROM risk_flags) AS total_flags
"""

FLAGGED_PROVIDERS_SQL = f"""
WITH fc AS (SELECT npi, COUNT(*) AS flag_count FROM risk_flags WHERE npi IS NOT NULL GROUP BY 1),
     sp AS (SELECT billing_provider_npi_num AS npi, {sql_money_sum('total_paid')} AS s FROM payments GROUP BY 1)
SELECT p.npi, p.name, p.taxonomy_desc, fc.flag_count, p.risk_score, COALESCE(sp.s, 0.0) AS total_spend
FROM providers p JOIN fc ON fc.npi = p.npi LEFT JOIN sp ON sp.npi = p.npi
ORDER BY fc.flag_count DESC, total_spend DESC, p.npi LIMIT 20
"""

SPEND_TREND_SQL = SCOPED_SPEND_SQL + f"""
SELECT billing_npi AS npi, period, {sql_money_sum('total_paid')} AS spend
FROM spend WHERE billing_npi IN (SELECT npi FROM cohort) GROUP BY 1, 2 ORDER BY 1, 2
"""

RESEARCH_LEADS_SQL = f"""
WITH fc AS (SELECT npi, COUNT(*) AS flag_count FROM risk_flags WHERE npi IS NOT NULL GROUP BY 1),
     sp AS (SELECT billing_provider_npi_num AS npi, {sql_money_sum('total_paid')} AS s FROM payments GROUP BY 1)
SELECT p.npi, p.name, p.auth_official_name AS official, p.auth_official_title AS title, p.mailing_address,
       fc.flag_count, sp.s AS total_spend,
       CASE WHEN p.auth_official_name IS NOT NULL AND p.auth_official_name <> ''
            THEN '{SEARCH_URL}' || replace(url_encode(p.auth_official_name), '%2F', '/') || '+'
                 || replace(url_encode(COALESCE(p.name, '')), '%2F', '/') END AS search_url
FROM providers p JOIN fc ON fc.npi = p.npi LEFT JOIN sp ON sp.npi = p.npi
ORDER BY fc.flag_count DESC, sp.s DESC NULLS LAST, p.npi LIMIT 20
"""

FLAG_DIGEST_SQL = """
SELECT npi, flag_type, COUNT(*) AS n_flags, MIN(detected_at) AS first_detected,
       MAX(detected_at) AS last_detected, MAX(flag_score) AS max_score
FROM risk_flags WHERE npi IS NOT NULL GROUP BY 1, 2
"""

EXCLUSION_MATCHES_SQL = """
SELECT p.npi, p.name, COUNT(*) AS listed_rows, MAX(e.excldate) AS latest_excl_date
FROM providers p JOIN exclusion_list e ON e.npi = p.npi
WHERE e.npi IS NOT NULL AND e.npi <> '0'
GROUP BY 1, 2
"""

CHECK_INTEGRITY_SQL = """
SELECT 'null_provider_npi' AS "check", CAST(NULL AS VARCHAR) AS npi, COUNT(*) AS n_rows
FROM providers WHERE npi IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'duplicate_provider_npi', npi, COUNT(*) FROM providers WHERE npi IS NOT NULL GROUP BY npi HAVING COUNT(*) > 1
UNION ALL
SELECT 'spend_without_provider', billing_provider_npi_num, COUNT(*) FROM payments
WHERE billing_provider_npi_num IS NOT NULL
  AND billing_provider_npi_num NOT IN (SELECT npi FROM providers WHERE npi IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'flag_without_provider', npi, COUNT(*) FROM risk_flags
WHERE npi IS NOT NULL AND npi NOT IN (SELECT npi FROM providers WHERE npi IS NOT NULL)
GROUP BY 2
"""

EXCLUSION_REINSTATEMENTS_SQL = """
WITH e AS (SELECT * FROM exclusion_list WHERE npi IS NOT NULL AND npi <> '0'),
listed AS (
  SELECT npi, COUNT(*) AS listed_rows,
         COUNT(*) FILTER (WHERE reindate IS NOT NULL AND reindate <> '' AND reindate <> '00000000') AS reinstated_rows,
         COUNT(*) FILTER (WHERE waiverdate IS NOT NULL AND waiverdate <> '' AND waiverdate <> '00000000') AS waived_rows,
         MAX(CASE WHEN reindate IS NOT NULL AND reindate <> '' AND reindate <> '00000000' THEN reindate END) AS latest_rein_date,
         MAX(CASE WHEN waiverdate IS NOT NULL AND waiverdate <> '' AND waiverdate <> '00000000' THEN waiverdate END)
           AS latest_waiver_date
  FROM e GROUP BY 1)
SELECT p.npi, p.name, p.is_excluded, l.listed_rows, l.reinstated_rows, l.waived_rows, l.latest_rein_date,
       l.latest_waiver_date
FROM providers p JOIN listed l ON l.npi = p.npi
WHERE l.reinstated_rows > 0 OR l.waived_rows > 0
"""
