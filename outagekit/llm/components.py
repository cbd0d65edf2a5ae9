"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.llm.storage import stored


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that links lead to, for every id that is not that smallest one.

    `links` has two long columns `a` and `b`. Returns `id` and `component_id`. Every step hangs each id and its
    neighbours below the smallest of them, first over all neighbours, then over the smaller ones, until only
    stars are left; this takes few steps however long the chains are. Each step is written before the next one
    reads it. Smallest neighbours combine before they are shuffled, so a hub is no burden.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = stored(ordered, "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours of each id go below the smallest one around it.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # Smaller neighbours go below the smallest of them, and so does the id itself.
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = stored(small.select("x.*").where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
