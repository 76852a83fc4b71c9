"""Bringing the stored spend table up to a new release of the spend file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals import schemas
from claim_signals.functions.exprs import cents
from claim_signals.sources.spend import SPEND_ORDER
from claim_signals.sources.store import conform
from claim_signals.sources.tables import current, is_published, publish_parts, stored

# Columns that make rows equal, amounts by the cent.
ROW = [c if c != "total_paid" else "cents" for c in schemas.SPEND_COLUMNS]


def _with_cents(spend: DataFrame) -> DataFrame:
    return spend.withColumn("cents", cents("total_paid")).select(*ROW)


def _digests(spend: DataFrame, side: str) -> DataFrame:
    """Rows, paid total and two sums of row hashes per month; bags of rows that differ agree in all with a chance of about 2**-128."""
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), *ROW).cast("decimal(38,0)"))
    return _with_cents(spend).groupBy("period").agg(
        F.struct(F.count("*").alias("rows"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"), digest(1).alias("one"), digest(2).alias("two")).alias(side))


def restate_spend(release: DataFrame) -> DataFrame:
    """Bring the stored spend table up to ``release`` and report, month by month, what changed.

    Months are compared as bags of rows: by a digest first, so that only the rows of
    months that differ are shuffled and matched. New and changed months are
    written, months that the release lacks are left out, and the others keep
    the files they have. The table then holds the same rows as after a full load.

    Columns: ``period``, ``change`` (``new``, ``gone``, ``changed`` or ``same``),
    ``rows_added`` (rows that the release has beyond the stored table),
    ``rows_removed`` (the reverse) and ``paid_change``.
    """
    spark = release.sparkSession
    release = stored(conform(release, "spend"), "release")
    before = conform(current(spark, "spend"), "spend") if is_published(spark, "spend") else release.limit(0)
    months = stored(_digests(release, "now").join(_digests(before, "then"), "period", "full_outer").select(
        "period", F.when(F.col("then").isNull(), "new").when(F.col("now").isNull(), "gone").when(F.col("now") == F.col("then"), "same").otherwise("changed").alias("change"),
        F.coalesce("now.rows", F.lit(0)).alias("now_rows"), F.coalesce("then.rows", F.lit(0)).alias("then_rows"),
        ((F.coalesce("now.cents", F.lit(0)) - F.coalesce("then.cents", F.lit(0))).cast("double") / 100.0).alias("paid_change"),
    ), "months")
    changes = {r["period"]: r["change"] for r in months.select("period", "change").collect()}  # one row per month

    differing = [p for p, change in changes.items() if change == "changed"]
    side = lambda rows, sign: _with_cents(rows.where(F.col("period").isin(differing))).withColumn("n", F.lit(sign))
    surplus = side(release, 1).unionByName(side(before, -1)).groupBy(*ROW).agg(F.sum("n").alias("n"))
    matched = surplus.groupBy("period").agg(F.sum(F.greatest("n", F.lit(0))).alias("more"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("less"))
    report = stored(months.join(matched, "period", "left").select(
        "period", "change",
        F.when(F.col("change") == "new", F.col("now_rows")).otherwise(F.coalesce("more", F.lit(0))).alias("rows_added"),
        F.when(F.col("change") == "gone", F.col("then_rows")).otherwise(F.coalesce("less", F.lit(0))).alias("rows_removed"),
        "paid_change"), "restatements")

    rewritten = [p for p, change in changes.items() if change != "same"]
    if rewritten:
        publish_parts(release.where(F.col("period").isin(rewritten)), "spend", SPEND_ORDER, map(str, rewritten))
    return report


#: The report for a stored table and a release with the columns of canonical spend.
SPEND_RESTATEMENTS_SQL = """
SELECT period,
       CASE WHEN SUM(was) = 0 THEN 'new' WHEN SUM(is_now) = 0 THEN 'gone' WHEN SUM(abs(is_now - was)) = 0 THEN 'same' ELSE 'changed' END AS change,
       CAST(SUM(greatest(is_now - was, 0)) AS BIGINT) AS rows_added, CAST(SUM(greatest(was - is_now, 0)) AS BIGINT) AS rows_removed,
       CAST(COALESCE(SUM((is_now - was) * cents), 0) AS DOUBLE) / 100.0 AS paid_change
FROM (SELECT billing_npi, servicing_npi, hcpcs_code, period, state, county, total_claims, unique_beneficiaries,
             CAST(round(total_paid * 100) AS BIGINT) AS cents, SUM(side) AS is_now, SUM(1 - side) AS was
      FROM (SELECT *, 1 AS side FROM release UNION ALL SELECT *, 0 AS side FROM stored_spend) GROUP BY ALL)
GROUP BY period
"""
