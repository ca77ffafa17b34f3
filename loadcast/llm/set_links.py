"""From shared keys to confirmed links between sets, without pairs of all members of a group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.components import connected_components
from loadcast.llm.shingles import linked_groups

#: Shingles of one block in the exact comparison (8 bytes each).
BLOCK_SHINGLES = 200_000


def key_groups(keyed: DataFrame) -> DataFrame:
    """node and component for the nodes of ``keyed`` (key, node) that share keys, directly or through others.

    Every member is tied to the first one under its key, which makes as many links as members.
    The keys are shuffled once.
    """
    first = F.min("node").over(Window.partitionBy("key"))
    return connected_components(keyed.select(F.col("node").alias("a"), first.alias("b")).where("a <> b"))


def confirmed_links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what full sets connect in each group.

    ``sets`` has node, component and shingles (64-bit hashes), ``members`` node,
    component and n_shingles.  Sets are linked at a Jaccard similarity of
    ``percent`` or more.  Large groups are dealt out in blocks, and every two
    blocks meet in one task, so a task holds two blocks however large a group is.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> own))"))
    met = (sets.join(blocks, "component").withColumn("own", own).select("*", other.alias("other"))
           .select("node", "component", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        order = np.argsort(nodes, kind="stable")
        stored = table["shingles"].to_pylist()
        group = linked_groups([np.frombuffer(stored[k], np.uint64) for k in order], percent)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": pa.array(nodes[order][linked], pa.int64()), "b": pa.array(nodes[order][group[linked]], pa.int64())})

    return met.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
