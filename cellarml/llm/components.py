"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.common import settled


def _with_least(links: DataFrame) -> DataFrame:
    """Adds to each (a, b) the smallest of a and all its partners."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (long columns a and b) with the smallest node each can reach: (node, root).

    Each round links larger partners to the smallest neighbour and then smaller ones; components become
    stars in about as many rounds as the logarithm of their size.  Only links move, never whole groups.
    Self-links and repeated links do no harm; an empty table gives an empty table."""
    links = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _with_least(large)
        links = settled(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(small.select("a", F.col("m").alias("b"))).distinct(), "components")
