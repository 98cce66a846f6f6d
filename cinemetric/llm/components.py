"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import checkpointed


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _pull(pairs: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that pass ``keep`` to the smallest node around ``a``."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return pairs.join(lowest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeated links and self-links don't matter.  Returns (node, component).
    Nodes in self-links only, and an empty table, give no rows.  Each round is
    checkpointed; the number of rounds grows with the logarithm of the longest
    chain, and no node's neighbours are ever gathered in one place.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpointed(ordered.distinct())
    before = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _pull(both, "b > a")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*")
            .where("a <> b")
        )
        links = checkpointed(small.distinct())
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
