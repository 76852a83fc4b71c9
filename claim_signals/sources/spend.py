"""Loading spend files into the canonical spend table.

The national file has one row per billing provider, servicing provider,
procedure code and month. Loading keeps rows whose billing NPI is a known
county provider, turns the month text into a date and stamps the county.
Rows are never de-duplicated: the same provider, code and month may appear
on several rows (one per servicing provider, or as a repeat).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claim_signals import schemas

MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"

# A provider's rows are dealt out to so many parts for a join on its id.
PROVIDER_PARTS = 16

# The spend table has a folder per month; its files are sorted by provider and code.
SPEND_ORDER = ("period", "billing_npi", "hcpcs_code")

# Reference SQL (DuckDB) for the in-scope spend rows; query SQL builds on it.
SCOPED_SPEND_SQL = """
WITH spend AS (
  SELECT billing_provider_npi_num AS billing_npi,
         servicing_provider_npi_num AS servicing_npi,
         hcpcs_code,
         CAST(strptime(claim_from_month || '-01', '%Y-%m-%d') AS DATE) AS period,
         total_paid,
         total_claims,
         total_unique_beneficiaries AS unique_beneficiaries
  FROM payments
  WHERE billing_provider_npi_num IN (SELECT npi FROM providers)
)
"""


def strict_month(text: Column) -> Column:
    """Month start of a ``YYYY-MM`` text; any other value fails the query.

    The text is validated by pattern and the date built from its digits,
    which is cheaper than a formatter parse on every row.
    """
    start = F.make_date(F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"), F.lit(1))
    return F.when(text.rlike(MONTH_PATTERN), start).otherwise(
        F.raise_error(F.concat(F.lit("unparseable claim month: "), F.coalesce(text, F.lit("<null>"))))
    )


def canonical_spend(payments: DataFrame, state: str | None = None, county: str | None = None) -> DataFrame:
    """Rename and cast the released columns into the canonical spend layout."""
    return payments.select(
        F.col("billing_provider_npi_num").cast("string").alias("billing_npi"),
        F.col("servicing_provider_npi_num").cast("string").alias("servicing_npi"),
        F.col("hcpcs_code").cast("string").alias("hcpcs_code"),
        strict_month(F.col("claim_from_month")).alias("period"),
        F.lit(state).cast("string").alias("state"),
        F.lit(county).cast("string").alias("county"),
        F.col("total_paid").cast("double").alias("total_paid"),
        F.col("total_claims").cast("long").alias("total_claims"),
        F.col("total_unique_beneficiaries").cast("long").alias("unique_beneficiaries"),
    )


def join_provider(spend: DataFrame, providers: DataFrame, how: str) -> DataFrame:
    """Join spend rows with ``providers`` (unique ``_npi`` and attributes) on the billing id.

    The rows of a provider go to ``PROVIDER_PARTS`` tasks, where the provider
    stands in each: one that bills a large share of all rows does not end up in
    one task, and a later sum per provider is formed in parts before its own
    shuffle. The repeated providers are never broadcast: Spark judges their size
    by the table they come from, and the driver and every executor would hold
    them all.
    """
    part = F.pmod(F.xxhash64("hcpcs_code", "period"), F.lit(PROVIDER_PARTS)).cast("int")
    each = providers.withColumn("_provider_part", F.explode(F.sequence(F.lit(0), F.lit(PROVIDER_PARTS - 1)))).hint("merge")
    match = (F.col("billing_npi") == F.col("_npi")) & (F.col("_part") == F.col("_provider_part"))
    return spend.withColumn("_part", part).join(each, match, how).drop("_part", "_provider_part", "_npi")


def checked_months(payments: DataFrame) -> DataFrame:
    """``payments``, failing on any row whose month is not a valid ``YYYY-MM``.

    The random term is always true; it keeps the check before a join that
    would otherwise first remove rows.
    """
    valid = strict_month(F.col("claim_from_month")).isNotNull()
    return payments.where((F.rand(0) >= 0) & valid)


def scoped_spend(payments: DataFrame, providers: DataFrame, state: str | None = None, county: str | None = None) -> DataFrame:
    """Canonical spend of billing providers present in ``providers``.

    A left semi join: it adds no columns and never multiplies rows.
    """
    return join_provider(canonical_spend(payments, state, county), providers.select(F.col("npi").alias("_npi")), "left_semi")


def scope_labels(scope_zips: DataFrame) -> tuple[str, str]:
    """The one (state, county) pair named by the county's ZIP list.

    The ZIP list is a small fixed table, so the distinct pair is read back.
    """
    pairs = scope_zips.select("state", "county").distinct().limit(2).collect()
    if len(pairs) != 1:
        raise ValueError(f"scope ZIP list must name exactly one state and county, found {len(pairs)}")
    return pairs[0]["state"], pairs[0]["county"]


def ingest_spend(payments: DataFrame, providers: DataFrame, scope_zips: DataFrame) -> DataFrame:
    """County spend from the national file, stamped with the county's labels.

    A bad month on any row, in scope or not, fails the load.
    """
    state, county = scope_labels(scope_zips)
    return scoped_spend(checked_months(payments), providers, state, county)


def write_spend(spend: DataFrame, path: str) -> None:
    """Replace the spend table at ``path``, partitioned by month.

    Rows are gathered by month first, a large month in several parts of the
    advisory partition size, so the number of files follows the data. Within
    files they are sorted by provider.
    """
    (
        spend.select(*schemas.SPEND_COLUMNS)
        .hint("rebalance", F.col("period"))
        .sortWithinPartitions(*SPEND_ORDER)
        .write.mode("overwrite")
        .partitionBy("period")
        .parquet(path)
    )


def read_spend(spark, path: str) -> DataFrame:
    """Read a spend table under its declared schema."""
    return spark.read.schema(schemas.SPEND).parquet(path).select(*schemas.SPEND_COLUMNS)


def read_payments_csv(spark, path: str) -> DataFrame:
    """The released spend CSV, bound by header name; every field read as text
    and cast afterwards so that ids keep their leading zeros."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(
        *[
            F.col(f.name.upper()).cast(f.dataType).alias(f.name)
            for f in schemas.RAW_PAYMENTS.fields
        ]
    )


INGEST_SPEND_SQL = """
SELECT billing_provider_npi_num AS billing_npi,
       servicing_provider_npi_num AS servicing_npi,
       hcpcs_code,
       CAST(strptime(claim_from_month || '-01', '%Y-%m-%d') AS DATE) AS period,
       (SELECT MIN(state) FROM scope_zips) AS state,
       (SELECT MIN(county) FROM scope_zips) AS county,
       total_paid,
       total_claims,
       total_unique_beneficiaries AS unique_beneficiaries
FROM payments
WHERE billing_provider_npi_num IN (SELECT npi FROM providers)
"""
