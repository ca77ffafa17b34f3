"""Removing paragraphs that nearly repeat an earlier paragraph of the corpus.

Paragraphs that share one of their lowest shingles with another get MinHash
signatures cut into bands, as long as the wanted recall allows.  Those that share a band are compared on their full shingle sets,
and of each connected component only the earliest paragraph stays.  Then the
same is done with the sentences of what is left, so that a passage copied into
another paragraph is found too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.components import connected_components
from loadcast.llm.lines import PLACE, described_lines, distinct_lines, line_keys, without_lines
from loadcast.llm.set_links import confirmed_links, key_groups
from loadcast.llm.shingles import BASE, lowest_shingles, mixed, shingle_sets
from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ship_package
from loadcast.sources.tables import read_table
from loadcast.workspace import materialize


#: So many ids of lines, or documents with their removed lines, are sent to all tasks; with more, the texts are shuffled.
FEW_LINES, FEW_DOCUMENTS = 1_000_000, 300_000
#: Between sentences, where one of five words or more begins; shorter ones belong to the sentence before.
SENTENCE = r"(?<=[.!?…] )(?=(?:[^ .!?…]+ ){4}[^ ])"


def tuned_bands(similarity: float, recall: float = 0.9999, slots: int = 40) -> tuple[int, int]:
    """Number and length of the longest bands that find pairs of ``similarity`` with probability ``recall``.

    >>> tuned_bands(0.8)
    (13, 3)
    """
    for rows in range(slots, 0, -1):
        bands = slots // rows
        if 1 - (1 - similarity**rows)**bands >= recall:
            return bands, rows
    raise ValueError("more slots are needed for this recall")


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A key for each band of each set's MinHash signature."""
    factors = mixed(np.arange(101, 101 + bands * rows, dtype=np.uint64)) | np.uint64(1)
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets)])[:-1]
    lowest = np.column_stack([np.minimum.reduceat(joined * f, starts) for f in factors])
    weights = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = (mixed(lowest).reshape(len(sets), bands, rows) * weights).sum(2, dtype=np.uint64)
    return mixed(keys * BASE + np.arange(bands, dtype=np.uint64))


def drop_repeated_paragraphs(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text) without paragraphs and sentences that are near copies of earlier ones; adds n_lines and n_removed.

    A paragraph is a line that is not blank.  Paragraphs are linked when their
    sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or
    more, those with fewer words when they are equal (letter case and spacing
    aside).  Of all that links connect the one with the smallest doc_id, or
    highest up in it, stays.  Sentences of ``words`` words or more that are left
    are then judged in the same way.  n_removed counts the lines that went whole.
    """
    ship_package(docs.sparkSession)
    whole = materialize(_without_copies(docs, words, percent), "distinct_paragraphs").withColumnsRenamed({"n_lines": "_lines", "n_removed": "_removed"})
    found = _without_copies(whole, words, percent, SENTENCE)
    return found.select(*[c for c in found.columns if c not in ("_lines", "_removed", "n_lines", "n_removed")],
                        F.col("_lines").alias("n_lines"), (F.col("_removed") + F.col("n_removed")).alias("n_removed"))


def _possible_copies(docs: DataFrame, words: int, percent: int, cut: str | None) -> DataFrame:
    """The lines or parts, with their text, that share one of their lowest shingles with another.

    Equal and linked ones all do, and most others don't, so only a part of the text is kept for the search.
    """
    keys = line_keys(docs, lambda lines: lowest_shingles(lines.words, lines.starts, lines.ends, words, percent), cut)
    sharing = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1").select("one").distinct()
    lines = described_lines(docs, cut=cut)
    if cut is not None:
        lines = lines.where(F.col("words") >= words)
    found = lines.join(broadcast_if_small(materialize(sharing, "sharing_lines"), FEW_LINES), "one")
    return materialize(found.select(lines.columns), "possible_copies")


def _without_copies(docs: DataFrame, words: int, percent: int, cut: str | None = None) -> DataFrame:
    """``docs`` without lines, or the parts into which ``cut`` splits them, that are near copies of earlier ones."""
    lines = _possible_copies(docs, words, percent, cut)
    classes = distinct_lines(lines)
    bands, rows = tuned_bands(percent / 100)

    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                found = band_keys(shingle_sets(batch.column("line").to_pylist(), words), bands, rows).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.reshape(-1)), pa.array(np.repeat(batch.column("node").to_numpy(), bands))], ["key", "node"])

    def sets(batches):
        for batch in batches:
            found = shingle_sets(batch.column("line").to_pylist(), words)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("component"), pa.array([s.tobytes() for s in found], pa.binary())],
                                             ["node", "component", "shingles"])

    long = classes.where(F.col("words") >= words).select("node", "words", "line")
    members = long.join(broadcast_if_small(key_groups(long.select("node", "line").mapInArrow(keys, "key long, node long")), FEW_LINES), "node")
    full = members.select("node", "component", "line").mapInArrow(sets, "node long, component long, shingles binary")
    links = confirmed_links(full, members.select("node", "component", F.col("words").alias("n_shingles")), percent)
    joined = classes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Nodes are in order of place, so a component is named after its earliest paragraph.
    earliest = classes.select(F.col("node").alias("component"), F.col("first").alias("earliest"))
    repeated = joined.where("places > 1 or component <> node").join(earliest, "component").select("one", "two", "earliest")
    removed = lines.join(repeated, ["one", "two"]).where(F.struct(*PLACE) != F.col("earliest"))
    return without_lines(docs, removed.select(*PLACE), cut, few=FEW_DOCUMENTS)


def documents_without_repeated_paragraphs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without near copies of earlier paragraphs."""
    return drop_repeated_paragraphs(read_table(spark, tables, "documents").select("doc_id", "text"))
