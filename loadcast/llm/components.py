"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (a, b).

    Each step hangs the larger neighbours of every node on its smallest one,
    then does the same for the smaller neighbours, until nothing moves; that
    takes about the logarithm of the longest path.  Every step is written to
    the shared folder, and only a count and a checksum come to the driver.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = materialize(ordered(edges), "components")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = ordered(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        smallest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(ordered(hung.join(smallest, "a").select("b", "low").toDF("a", "b")
                                    .unionByName(smallest.toDF("a", "b"))), "components")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select("b").distinct().select(F.col("b").alias("a"), "b")
    return edges.unionByName(roots).toDF("node", "component")
