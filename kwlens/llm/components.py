"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlens.llm.text import settled


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node in ``links`` (a, b) but the smallest ones.

    Each round hangs all neighbours of a node on the smallest of them, first the larger ones, then
    the smaller ones, until only stars are left. Chains shrink by half or more in a round.
    """

    def hang(pairs: DataFrame, only_larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        joined = pairs.join(least, "a")
        if only_larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        ).where("a <> b")

    down = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both, only_larger=True).distinct()
        down = settled(hang(large, only_larger=False).distinct())
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
