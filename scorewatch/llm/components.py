"""Connected components of links that Spark holds, whatever the size of the largest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorewatch.llm.corpus import stored


def with_smallest(links: DataFrame) -> DataFrame:
    """Add to each link (a, b) the smallest ``b`` that its ``a`` is linked to, as ``low``.

    The minima are stored first: the join then reads two plain tables, and Spark can
    split the partition of an ``a`` with very many links."""
    lows = stored(links.groupBy("a").agg(F.min("b").alias("low")), "lows")
    return links.join(lows, "a")


def are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` and no ``b`` is itself an ``a``."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    busy = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1")
    return busy.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``root``, its smallest node.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Links are turned into
    stars around ever smaller nodes (the large-star and small-star steps of Kiveris et
    al., 2014) until each component is one star, which takes a few passes even for long
    chains. Links with a null end or to the node itself are ignored; no links give no rows."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    while not are_stars(links):
        both = with_smallest(links.union(links.select("b", "a")))
        large = stored(both.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")), "large")
        small = with_smallest(large)
        links = stored(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(small.select("a", "low")).distinct(), "small")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
