"""Connected components of a graph given as links between ids of any ordered type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (columns ``a`` and ``b``).

    Alternates two steps until nothing changes: every id links its larger neighbours to its smallest
    neighbour, then its smaller neighbours and itself to the smallest.  The number of rounds grows with the logarithm
    of the longest chain.  Smallest neighbours are written before the join with the links,
    so adaptive execution can split an id that holds many links.
    """
    stars = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = materialize(larger)
        lowest = materialize(larger.groupBy("a").agg(F.min("b").alias("low")))
        joined = larger.join(lowest, "a")
        smaller = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
        seen = Observation()
        after = materialize(smaller.distinct().observe(
            seen, F.count("*").alias("rows"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")))
        before = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        stars = after
        if tuple(before) == (seen.get["rows"], seen.get["hash"]):
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
