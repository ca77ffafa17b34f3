"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has 30 slots of 16 bits.  It is split into 6 chunks of 5 slots: if
two signatures differ in at most 11 slots, some chunk differs in at most one
(pigeonhole).  So each document is indexed, for every chunk, under each choice
of the one slot that may be wrong, and documents that share a key are
candidates.  Groups of candidates are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.components import connected_components
from loadcast.llm.set_links import confirmed_links, key_groups
from loadcast.llm.shingles import BASE, mixed, shingle_sets
from loadcast.llm.text_batches import HASHED_BYTES, slices
from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ship_package
from loadcast.sources.tables import read_table
from loadcast.workspace import materialize

CHUNKS, CHUNK_SLOTS = 6, 5
SLOTS = CHUNKS * CHUNK_SLOTS
_FACTORS = mixed(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of the set under each of 30 hash functions."""
    lowest = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 4096):
        part = shingles[first:first + 4096]
        np.minimum(lowest, (part[None, :] * _FACTORS[:, None]).min(1), out=lowest)
    return (mixed(lowest) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """A key for each chunk and each slot of it that may differ; one row per signature."""
    slots = mixed(signatures.astype(np.uint64) + (np.arange(SLOTS, dtype=np.uint64) << np.uint64(16)))
    chunks = slots.reshape(-1, CHUNKS, CHUNK_SLOTS)
    without = chunks.sum(2, keepdims=True, dtype=np.uint64) - chunks
    return mixed(without.reshape(-1, SLOTS) * BASE + np.arange(SLOTS, dtype=np.uint64)).view(np.int64)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set, and its signature."""
    def describe(batches):
        for batch in slices(batches, size=HASHED_BYTES):
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([signature(s).tobytes() for s in sets], pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, digest binary, signature binary")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """node and component for the classes that share keys, directly or through others."""
    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                found = chunk_keys(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SLOTS))
                yield pa.RecordBatch.from_arrays([pa.array(found.reshape(-1)), pa.array(np.repeat(batch.column("node").to_numpy(), SLOTS))], ["key", "node"])

    return key_groups(classes.select("node", "signature").mapInArrow(keys, "key long, node long"))


def _full_sets(docs: DataFrame, groups: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the grouped documents, from their whole texts."""
    def sets(batches):
        for batch in slices(batches, size=HASHED_BYTES):
            found = shingle_sets(batch.column("text").to_pylist(), words)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("component"), pa.array([s.tobytes() for s in found], pa.binary())],
                                             ["node", "component", "shingles"])

    return (docs.select(F.col("doc_id").alias("node"), "text").join(groups, "node").select("node", "component", "text")
            .mapInArrow(sets, "node long, component long, shingles binary"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more.  component_id is the smallest
    doc_id that links reach; kept marks that document.  Rows with a null text
    or without words are linked with nothing.  Rows that share a doc_id count
    as versions of one document.
    """
    ship_package(docs.sparkSession)
    described = materialize(_described(docs, words), "signatures")
    classes = described.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    # Few documents have candidates, so their ids mostly fit beside the texts, which then need no shuffle.
    groups = broadcast_if_small(_candidate_groups(classes), 1_000_000)
    sizes = classes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    found = connected_components(confirmed_links(_full_sets(docs, groups, words), groups.join(sizes, "node"), percent))
    placed = classes.select("digest", "node").join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("class_id"))
    component = F.coalesce("class_id", "doc_id")
    return (described.join(placed, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents by three-word shingles at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables, "documents"), words=3, percent=85)
