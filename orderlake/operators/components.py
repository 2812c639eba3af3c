"""Connected components of a link table, by alternating large-star and small-star steps.

Every step replaces links by links to the least neighbour, so the number of
steps grows with the logarithm of the longest chain, and a node never gathers
its neighbours in one row: each step is one partial aggregate and one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root


def _point_to_least(links: DataFrame) -> DataFrame:
    """For links (a, b): every b, and a itself, linked to the least of a and its partners."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns (node, component): every linked node with the least node reachable from it.

    `links` holds undirected pairs of any orderable type; repeated pairs, self-links and
    links with a null end are allowed, the latter link nothing. Nodes without a link to
    another node are not returned.
    """
    checkpoint_root(links.sparkSession)
    pairs = (links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        pairs = _point_to_least(large).where("a <> b").distinct().checkpoint()
        now = _state(pairs)
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
