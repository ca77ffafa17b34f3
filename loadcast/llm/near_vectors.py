"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random sign changes and fast Hadamard transforms; its
hash is the axis it then lies closest to.  A table joins two such hashes, and
each vector is also filed under its second-best axes (multiprobe).  Vectors of
one label that share a bucket are compared by cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.components import connected_components
from loadcast.llm.shingles import BASE, mixed
from loadcast.session import ship_package
from loadcast.sources.tables import read_table
from loadcast.workspace import materialize

TABLES = 10
#: Which choice (0 best, 1 second) of both hashes a vector is filed under.
PROBES = ((0, 0), (0, 1), (1, 0))
BLOCK_ROWS = 1024
BUNDLE_ROWS = 20_000


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """``vectors`` (width a power of two) after three rounds of random signs and a Hadamard transform."""
    random = np.random.default_rng(seed)
    rows, width = vectors.shape
    for _ in range(3):
        vectors = vectors * random.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pair = vectors.reshape(rows, -1, 2, half)
            vectors = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(rows, width)
            half *= 2
        vectors /= np.sqrt(width)
    return vectors


def bucket_keys(vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Keys of the buckets that each vector is filed under; ``groups`` keeps labels apart."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    keys = []
    for table in range(TABLES):
        axes = []
        for part in range(2):
            turned = rotated(padded, 2 * table + part)
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            best = np.column_stack([best, best[:, -1:]])[:, :2]
            axes.append(2 * best + (np.take_along_axis(turned, best, 1) < 0))
        for one, two in PROBES:
            code = (axes[0][:, one] * (2 * width) + axes[1][:, two]) * TABLES + table
            keys.append(mixed(mixed(groups.astype(np.uint64) + BASE) + code.astype(np.uint64)))
    return np.column_stack(keys).view(np.int64)


def _linked(bucket: np.ndarray, side: np.ndarray, vectors: np.ndarray, keys: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs within equal values of ``bucket`` (sorted).

    A pair that shares several buckets counts in the one with the smallest key.
    Rows of two blocks (side 1 and 2) are compared across only.
    """
    found = []
    start, step = np.arange(len(bucket)), 0
    while len(start):
        step += 1
        start = start[start + step < len(bucket)]
        start = start[bucket[start] == bucket[start + step]]
        other = start + step
        fit = (side[start] == 0) | (side[start] != side[other])
        a, b = start[fit], other[fit]
        close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= similarity
        a, b = a[close], b[close]
        for first in range(0, len(a), 2000):
            x, y = a[first:first + 2000], b[first:first + 2000]
            shared = (keys[x][:, :, None] == keys[y][:, None, :]).any(2)
            own = np.where(shared, keys[x], np.iinfo(np.int64).max).min(1) == keys[x, -1]
            found.append(np.column_stack([x[own], y[own]]))
    pairs = np.concatenate(found) if found else np.zeros((0, 2), int)
    return pairs[:, 0], pairs[:, 1]


def near_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label are linked at a cosine of ``similarity`` or more.
    n_links counts the other vectors linked directly, component_id is the
    smallest vec_id that links reach, and kept marks it.  Rows without a label,
    and vectors that are null, empty, all zero or hold a null or non-finite
    component, are linked with nothing, as are vectors of different lengths.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(valid, F.lit(False)).alias("valid"))
    # Equal vectors are one class with a count, so copies make no pairs.
    classes = materialize(rows.where("valid").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    def file(batches):
        for batch in batches:
            width = np.array([len(v) for v in batch.column("embedding").to_pylist()])
            for size in np.unique(width):
                part = batch.filter(pa.array(width == size))
                values = np.array(part.column("embedding").to_pylist(), np.float64)
                group = part.column("group").to_numpy()
                keys = bucket_keys(values / np.linalg.norm(values, axis=1, keepdims=True), group)
                n = keys.shape[1]
                row = np.repeat(np.arange(len(keys)), n)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32) * n), pa.array(keys[row].reshape(-1)))
                yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), part.column("node").take(pa.array(row)), listed], ["key", "node", "keys"])

    grouped = classes.select("node", "embedding", F.xxhash64("label", F.size("embedding")).alias("group"))
    filed = materialize(grouped.mapInArrow(file, "key long, node long, keys array<long>"), "buckets")
    met = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (filed.join(met, "key").withColumn("own", own).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2))
             .withColumn("bucket", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))))
    total = met.agg(F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")).first()
    bundles = 1 + (filed.count() + total[0]) // BUNDLE_ROWS
    ready = (dealt.join(classes.select("node", "embedding", "copies"), "node")
             .select("bucket", "side", "key", "node", "keys", "embedding", "copies", F.pmod("bucket", F.lit(bundles)).alias("bundle")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("node", "ascending")])
        values = table["embedding"].to_pylist()
        width = max(map(len, values))
        matrix = np.array([v + [0.0] * (width - len(v)) for v in values], np.float64)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        keys = np.column_stack([np.array(table["keys"].to_pylist(), np.int64), table["key"].to_numpy()])
        a, b = _linked(table["bucket"].to_numpy(), table["side"].to_numpy(), matrix, keys, similarity)
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        ids, at = np.unique(nodes, return_inverse=True)
        links = np.bincount(np.concatenate([at[a], at[b]]), weights=np.concatenate([copies[b], copies[a]]), minlength=len(ids))
        lowest, a, b = np.arange(len(ids)), at[a], at[b]
        while len(a) and (lowest[a] != lowest[b]).any():
            least = np.minimum(lowest[a], lowest[b])
            np.minimum.at(lowest, a, least)
            np.minimum.at(lowest, b, least)
        some = np.flatnonzero(links)
        return pa.table({"node": pa.array(ids[some]), "links": pa.array(links[some].astype(np.int64)), "b": pa.array(ids[lowest[some]])})

    links = materialize(ready.groupBy("bundle").applyInArrow(compare, "node long, links long, b long"), "vector_links")
    found = connected_components(links.select(F.col("node").alias("a"), "b"))
    counted = (classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(found, "node", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id"), F.lit(True).alias("valid")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(counted, ["valid", "label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings at a cosine of 0.98."""
    return near_vectors(read_table(spark, tables, "embeddings"))
