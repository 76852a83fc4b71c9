"""Who stands behind the billed work: servicing providers, and organisations that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claim_signals.functions.exprs import cents, money_sum, safe_div
from claim_signals.functions.graph import components
from claim_signals.operators.registry import flatten_registry


def _dollars(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast("double") / F.lit(100.0)


def servicing_study(spend: DataFrame, servicing_registry: DataFrame, registry: DataFrame) -> DataFrame:
    """Paid total, billers and main biller of every servicing provider.

    The main biller is the one with the largest paid total, the smallest NPI
    among equals. Name and taxonomy come from ``servicing_registry`` if that
    has a record, else from ``registry``. Spend is first summed up by pair of
    providers, so one that bills or serves on many rows is not gathered.
    """
    pairs = spend.where("servicing_npi is not null").groupBy("servicing_npi", "billing_npi").agg(
        F.coalesce(F.sum(cents("total_paid")), F.lit(0)).alias("cents"), F.sum("total_claims").alias("claims"))
    best = F.min(F.struct((-F.col("cents")).alias("owed"), F.col("billing_npi").alias("npi")))
    totals = pairs.groupBy(F.col("servicing_npi").alias("npi")).agg(
        F.sum("cents").alias("cents"), F.coalesce(F.sum("claims"), F.lit(0)).alias("total_claims"), F.count("*").alias("n_billers"), best.alias("best"))
    later, earlier = (
        flatten_registry(source).select("npi", F.struct("name", "taxonomy_desc").alias(label))
        for source, label in ((servicing_registry, "later"), (registry, "earlier"))
    )
    record = F.coalesce("later", "earlier")
    return totals.join(later, "npi", "left").join(earlier, "npi", "left").select(
        "npi", record["name"].alias("name"), record["taxonomy_desc"].alias("taxonomy_desc"), _dollars(F.col("cents")).alias("total_paid"),
        "total_claims", "n_billers", F.col("best.npi").alias("top_biller_npi"), safe_div(-F.col("best.owed"), F.col("cents")).alias("top_biller_share"))


def unattributed_spend(spend: DataFrame) -> DataFrame:
    """Rows and paid total of the spend that names no servicing provider."""
    return spend.where("servicing_npi is null").agg(F.count("*").alias("n_rows"), F.coalesce(money_sum("total_paid"), F.lit(0.0)).alias("total_paid"))


def _plain(text: Column) -> Column:
    """A text without regard to case and white space; null if blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " ")), F.lit(""))


def ownership_groups(providers: DataFrame, spend: DataFrame) -> DataFrame:
    """Organisations connected by a shared name, official or mailing address, with the spending of each group.

    An official is a name with its phone number, an address a street line with
    the first five characters of its ZIP code. All organisations that share a
    feature are linked with the one of the smallest NPI, never in pairs, and
    the links are followed over any number of steps.
    """
    orgs = providers.where("org_type = 'NPI-2'")
    feature = lambda kind, one, two: F.struct(F.lit(kind).alias("kind"), one.alias("one"), two.alias("two"))
    features = F.array(
        feature("name", _plain(F.col("name")), F.lit("")),
        feature("official", _plain(F.col("auth_official_name")), _plain(F.col("auth_official_phone"))),
        feature("address", _plain(F.col("mailing_address")), _plain(F.substring(F.regexp_replace("mailing_zip", r"(?U)\A\s+", ""), 1, 5))),
    )
    shared = orgs.select("npi", F.explode(features).alias("f")).select("npi", "f.*").where("one is not null and two is not null")
    heads = shared.groupBy("kind", "one", "two").agg(F.min("npi").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = components(shared.join(heads, ["kind", "one", "two"]).select(F.col("npi").alias("a"), F.col("head").alias("b")))
    heads = groups.select(F.col("component").alias("node"), "component").distinct()
    members = groups.union(heads).distinct().toDF("npi", "group_id")
    paid = spend.groupBy(F.col("billing_npi").alias("npi")).agg(F.sum(cents("total_paid")).alias("cents"))
    each = members.join(paid, "npi", "left")
    total = each.groupBy("group_id").agg(F.count("*").alias("group_size"), F.sum("cents").alias("group_cents"))
    return each.join(total, "group_id").select(
        "npi", "group_id", "group_size", _dollars(F.col("cents")).alias("total_paid"), _dollars(F.col("group_cents")).alias("group_paid"))
