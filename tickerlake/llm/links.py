"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.staging import drop_staged, stage


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach: columns ``node`` and ``component``.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Both keep the components and bend them into stars, in about as many passes
    as the logarithm of the largest component. Nodes linked only to themselves
    or to null do not appear; a hub's links are joined, never collected.
    """
    spark = links.sparkSession
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stage(pairs.where("u != v").distinct(), "links")
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        bent = stage(small.union(lowest).distinct(), "links")
        before, mark = mark, _fingerprint(bent)
        drop_staged(spark, edges)
        edges = bent
        if mark == before:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def group_minimum(groups: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """Smallest ``value`` of each component: columns ``node`` and ``value``; ``values`` has one row per node."""
    held = stage(groups.join(values, "node"), "groups")
    lowest = held.groupBy("component").agg(F.min(value).alias("lowest"))
    return held.join(lowest, "component").select("node", F.col("lowest").alias(value))


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    """Count and order-free hash of the links, to see whether a pass changed them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
