"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node can reach, as columns ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b`` (long). Each round links every node to the smallest
    node around it, which shortens all paths, until nothing changes; the number of rounds grows
    with the logarithm of the longest path. Links with a null end and loops say nothing and are
    ignored. No node's neighbours are ever gathered in one place.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a > b").distinct()

    def toward_smallest(pairs: DataFrame, both_ways: bool) -> DataFrame:
        """Link the neighbours of each node, larger ones or smaller ones, to the smallest of them all."""
        around = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else pairs
        least = around.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("node", "low").alias("low"))
        joined = around.join(least, around["a"] == least["node"])
        if both_ways:
            return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(least.select(F.col("node").alias("a"), F.col("low").alias("b")))

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, seen = stored(tidy(links.filter("a is not null and b is not null")), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        wide = toward_smallest(now, True)
        now = stored(tidy(toward_smallest(tidy(wide), False)), "links")
