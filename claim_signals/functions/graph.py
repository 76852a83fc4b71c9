"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.sources.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches (``node``, ``component``), for the nodes of ``edges`` (``a``, ``b``).

    Each pass hangs every node's neighbours under the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes. A node
    with many neighbours is summed up before the shuffle and joined, never gathered.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    last = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            break
        last = state
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(least.toDF("a", "b"))
        edges = stored(small.distinct(), "edges")
    return edges.toDF("node", "component")
