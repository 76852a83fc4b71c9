"""The network of providers that bill for each other's work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claim_signals.functions.exprs import cents
from claim_signals.sources.tables import stored


def core_levels(links: DataFrame) -> DataFrame:
    """The core level of each node of an undirected graph: ``node``, ``partners`` and ``core_level``.

    ``links`` has each link once in each direction (``a``, ``b``). The level is the
    largest k for which a node belongs to some set of nodes that all have k
    partners within the set. Every node starts at its number of partners. In each
    pass it sinks to the largest k for which k of its partners stand at k or
    above, until none sinks any further. After the first pass only nodes that a
    partner has sunk past are looked at again; the others keep their support.
    Partners are counted by their level before they are shuffled, so a node with
    many is never gathered. In the passes nodes are numbers, which are joined
    faster than text.
    """
    nodes = stored(links.groupBy("a").agg(F.count("*").alias("partners")).withColumn("number", F.monotonically_increasing_id()), "linked_nodes")
    first, second = (nodes.select(F.col("a").alias(end), F.col("number").alias(f"{end}_number")) for end in ("a", "b"))
    links = stored(links.join(first, "a").join(second, "b").select(F.col("a_number").alias("a"), F.col("b_number").alias("b")), "numbered_links")
    levels = nodes.select(F.col("number").alias("node"), F.col("partners").alias("core_level"))
    open_ = levels.select(F.col("node").alias("a"), F.col("core_level").alias("own"))
    above = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("level")))
    while True:
        theirs = levels.select(F.col("node").alias("b"), F.col("core_level").alias("theirs"))
        at = links.join(open_, "a").join(theirs, "b").groupBy("a", "own", F.least("own", "theirs").alias("level")).agg(F.count("*").alias("n"))
        sunk = stored(at.withColumn("k", F.least("level", above)).groupBy("a", "own").agg(F.max("k").alias("now")).where("now < own"), "sunk_nodes")
        if sunk.isEmpty():
            return nodes.join(levels, nodes["number"] == levels["node"]).select(F.col("a").alias("node"), "partners", "core_level")
        levels = stored(levels.join(sunk.select(F.col("a").alias("node"), "now"), "node", "left").select(
            "node", F.coalesce("now", "core_level").alias("core_level")), "core_levels")
        theirs = levels.select(F.col("node").alias("b"), F.col("core_level").alias("theirs"))
        passed = links.join(sunk, "a").join(theirs, "b").where("now < theirs and theirs <= own")
        open_ = stored(passed.select(F.col("b").alias("a"), F.col("theirs").alias("own")).distinct(), "open_nodes")


def billing_rings(spend: DataFrame) -> DataFrame:
    """How deep in the network of billing and servicing providers each one sits, and how much money stays there.

    Two providers are linked if one billed for the other's work; rows without a
    servicing provider, or with the biller itself, link nobody. ``partners`` is
    the number of providers linked with one, ``core_level`` as in
    :func:`core_levels`, and ``core_paid`` the money paid over its links with
    partners at its own level or deeper.
    """
    linking = spend.where(F.col("servicing_npi").rlike(r"\S") & (F.col("servicing_npi") != F.col("billing_npi")))
    pairs = linking.groupBy(F.least("billing_npi", "servicing_npi").alias("a"), F.greatest("billing_npi", "servicing_npi").alias("b")).agg(
        F.coalesce(F.sum(cents("total_paid")), F.lit(0)).alias("cents"))
    links = stored(pairs.union(pairs.select("b", "a", "cents")), "provider_links")
    levels = core_levels(links)
    own = levels.select(F.col("node").alias("a"), "partners", "core_level")
    theirs = levels.select(F.col("node").alias("b"), F.col("core_level").alias("theirs"))
    kept = F.when(F.col("theirs") >= F.col("core_level"), F.col("cents")).otherwise(0)
    return links.join(theirs, "b").join(own, "a").groupBy(F.col("a").alias("npi"), "partners", "core_level").agg(
        (F.sum(kept).cast("double") / 100.0).alias("core_paid"))
