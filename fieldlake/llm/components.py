"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.common import stored


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    return tuple(links.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    ``links`` has two columns ``a`` and ``b`` of type long, in any direction
    and with repeats. Returns ``node`` and ``root``; each root is listed with
    itself. An empty table gives an empty result; links from a node to itself
    and links with a null end are ignored.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, the smallest node that it knows. The
    rounds needed grow with the logarithm of the longest chain. Only
    aggregates and joins on single nodes are used, so no component has to fit
    into one task.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links")
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = (both.where("b > a").join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                   .select("x.a", "x.b").where("a <> b").distinct())
        links = stored(smaller, "component-links")
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
