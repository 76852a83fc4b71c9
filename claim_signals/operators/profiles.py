"""What providers bill, compared with others of their specialty: sets of codes, and whole profiles."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claim_signals.operators.benchmarks import with_provider
from claim_signals.sources.spend import SCOPED_SPEND_SQL
from claim_signals.sources.tables import stored

#: Similarities this close count as equal.
TIE = 1e-9


def code_bundles(spend: DataFrame, providers: DataFrame, least_support: float = 0.005, most_peers: float = 0.05) -> DataFrame:
    """Sets of codes often billed together, by providers whose specialty hardly bills them so.

    A basket holds the distinct codes of a provider in a month; a bundle is a set of two
    or more codes that a share of ``least_support`` of all baskets contain. One row per
    provider and bundle if fewer than ``most_peers`` of the providers of its
    specialty ever billed it: the provider's months with it (``n_months``), all baskets
    with it (``support``) and the share of peers (``peer_share``).
    """
    months = with_provider(spend, providers).groupBy("billing_npi", "taxonomy_desc", "period").agg(F.collect_set("hcpcs_code").alias("codes"))
    baskets = stored(months.withColumn("basket", F.monotonically_increasing_id()), "baskets")
    n = baskets.count()
    # A little less than the share, so that rounding loses none; the exact test follows.
    frequent = FPGrowth(itemsCol="codes", minSupport=least_support * (1 - TIE)).fit(baskets.select("codes")).freqItemsets
    frequent = stored(frequent.where(F.col("freq") >= F.lit(least_support * (1 - TIE) * n)), "frequent_codes")
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("code"), F.col("freq").alias("uses"))
    bundles = frequent.where(F.size("items") > 1).select(F.array_join(F.array_sort("items"), "|").alias("bundle"), "items", F.col("freq").alias("support"))

    # A basket meets a bundle by the rarest of its codes only.
    rarest = bundles.select("bundle", "items", "support", F.explode("items").alias("code")).join(single, "code").groupBy("bundle", "items", "support").agg(
        F.min(F.struct("uses", "code"))["code"].alias("code"))
    met = baskets.where("taxonomy_desc is not null").select("*", F.explode("codes").alias("code")).join(rarest, "code")
    held = met.where(F.size(F.array_except("items", "codes")) == 0).groupBy(F.col("billing_npi").alias("npi"), "taxonomy_desc", "bundle", "support").agg(F.count("*").alias("n_months"))
    held = stored(held, "held_bundles")
    peers = baskets.groupBy("taxonomy_desc").agg(F.count_distinct("billing_npi").alias("peers"))
    users = held.groupBy("taxonomy_desc", "bundle").agg(F.count("*").alias("users"))
    return held.join(users, ["taxonomy_desc", "bundle"]).join(peers, "taxonomy_desc").withColumn("peer_share", F.col("users") / F.col("peers")).where(
        F.col("peer_share") < most_peers).select("npi", "bundle", "n_months", "support", "peer_share")


def specialty_mismatch(spend: DataFrame, providers: DataFrame) -> DataFrame:
    """Providers whose billed codes are more like those of another specialty than of their own.

    A profile gives each code its share of the provider's claims, a specialty's centre is
    the mean of its providers' profiles, and likeness is the cosine between the two.
    Profiles and centres meet by code, so only specialties that share one are
    compared; the others have a likeness of 0.
    """
    claims = with_provider(spend, providers).where("taxonomy_desc is not null").groupBy(F.col("billing_npi").alias("npi"), "taxonomy_desc", "hcpcs_code").agg(F.sum("total_claims").alias("claims"))
    total = F.sum("claims").over(Window.partitionBy("npi"))  # one row per code
    shares = stored(claims.withColumn("total", total).where("total > 0").select("npi", "taxonomy_desc", "hcpcs_code", (F.col("claims") / F.col("total")).alias("share")), "profiles")
    lengths = shares.groupBy("npi", "taxonomy_desc").agg(F.sqrt(F.sum(F.col("share") ** 2)).alias("length"))
    sizes = lengths.groupBy("taxonomy_desc").agg(F.count("*").alias("members"))
    centres = stored(shares.groupBy("taxonomy_desc", "hcpcs_code").agg(F.sum("share").alias("sum")).join(sizes, "taxonomy_desc").select(
        F.col("taxonomy_desc").alias("other"), "hcpcs_code", (F.col("sum") / F.col("members")).alias("mean")), "centres")
    centre_lengths = centres.groupBy("other").agg(F.sqrt(F.sum(F.col("mean") ** 2)).alias("centre_length"))

    dots = shares.join(centres, "hcpcs_code").groupBy("npi", "taxonomy_desc", "other").agg(F.sum(F.col("share") * F.col("mean")).alias("dot"))
    likeness = dots.join(lengths, ["npi", "taxonomy_desc"]).join(centre_lengths, "other").withColumn("likeness", F.col("dot") / (F.col("length") * F.col("centre_length")))
    is_own = F.col("other") == F.col("taxonomy_desc")
    best = F.max(F.when(~is_own, F.col("likeness"))).over(Window.partitionBy("npi"))  # one row per specialty
    near = ~is_own & (F.col("likeness") >= F.col("best") - TIE)
    found = likeness.withColumn("best", best).groupBy("npi", "taxonomy_desc").agg(
        F.max(F.when(is_own, F.col("likeness"))).alias("own_similarity"), F.max("best").alias("best"), F.min(F.when(near, F.col("other"))).alias("nearest"))
    # Where no other specialty shares a code, all are equally far: the first by name is the nearest.
    first = {f"first_{i}": r["other"] for i, r in enumerate(centre_lengths.select("other").orderBy("other").limit(2).collect())}
    some = F.when(F.col("taxonomy_desc") != first.get("first_0"), first.get("first_0")).otherwise(first.get("first_1"))
    far = F.coalesce(F.col("best"), F.lit(0.0)) <= TIE
    nearest = F.when(far, some).otherwise(F.col("nearest"))
    similarity = F.when(nearest.isNotNull(), F.coalesce("best", F.lit(0.0)))
    return found.select("npi", "taxonomy_desc", "own_similarity", nearest.alias("nearest_taxonomy"), similarity.alias("nearest_similarity"),
                        F.coalesce(similarity > F.col("own_similarity") + TIE, F.lit(False)).alias("mismatch"))


SPECIALTY_MISMATCH_SQL = SCOPED_SPEND_SQL + """
, c AS (SELECT s.billing_npi AS npi, p.taxonomy_desc, s.hcpcs_code, SUM(s.total_claims) AS n
        FROM spend s JOIN providers p ON s.billing_npi = p.npi WHERE p.taxonomy_desc IS NOT NULL GROUP BY ALL)
, t AS (SELECT npi, SUM(n) AS total FROM c GROUP BY 1 HAVING SUM(n) > 0)
, f AS (SELECT c.npi, taxonomy_desc, hcpcs_code, n / total AS share FROM c JOIN t USING (npi))
, z AS (SELECT taxonomy_desc AS other, COUNT(DISTINCT npi) AS members FROM f GROUP BY 1)
, m AS (SELECT f.taxonomy_desc AS other, hcpcs_code, SUM(share) / MAX(members) AS mean FROM f JOIN z ON f.taxonomy_desc = z.other GROUP BY ALL)
, l AS (SELECT npi, taxonomy_desc, sqrt(SUM(share * share)) AS length FROM f GROUP BY ALL)
, d AS (SELECT npi, other, SUM(share * mean) AS dot FROM f JOIN m USING (hcpcs_code) GROUP BY ALL)
, s AS (SELECT l.npi, l.taxonomy_desc, z.other, COALESCE(dot, 0) / (length * (SELECT sqrt(SUM(mean * mean)) FROM m WHERE m.other = z.other)) AS likeness
        FROM l CROSS JOIN z LEFT JOIN d ON d.npi = l.npi AND d.other = z.other)
, b AS (SELECT npi, MAX(likeness) AS best FROM s WHERE other <> taxonomy_desc GROUP BY 1)
SELECT s.npi, s.taxonomy_desc, MAX(CASE WHEN other = taxonomy_desc THEN likeness END) AS own_similarity,
       MIN(CASE WHEN other <> taxonomy_desc AND likeness >= best - 1e-9 THEN other END) AS nearest_taxonomy, MAX(best) AS nearest_similarity,
       COALESCE(MAX(best) > MAX(CASE WHEN other = taxonomy_desc THEN likeness END) + 1e-9, FALSE) AS mismatch
FROM s LEFT JOIN b USING (npi) GROUP BY ALL
"""
