"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links``.

    ``links`` has ``a`` and ``b``.  Large-star and small-star steps alternate: each hooks the
    neighbours of a node to the smallest one, until the links form one star per component.
    Only links move between tasks; the driver compares two checksums per round.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                   .where("v <> u").distinct())
    state, seen = _checksum(edges), None
    while state != seen:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        hooked = large.join(least, "v")
        small = hooked.select("v", F.col("m").alias("u")).unionByName(
            hooked.select(F.col("u").alias("v"), F.col("m").alias("u"))).where("v <> u").distinct()
        edges = stored(small)
        state, seen = _checksum(edges), state
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
