"""Removing lines that repeat an earlier line of the corpus, exactly or but for one word.

Edits are counted in words: one inserted, deleted or replaced.  Two lines that
close have a deletion variant in common (the line without one word), so all
variants are emitted as hashed keys and equal ones joined.  Only lines that
share a half with another line can be that close, and only those emit variants.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.lines import PLACE, HashedLines, described_lines, distinct_lines, line_texts, without_lines
from loadcast.llm.shingles import mixed
from loadcast.session import ship_package
from loadcast.sources.tables import read_table
from loadcast.workspace import materialize


def _halves(_: list[str], lines: HashedLines) -> np.ndarray:
    """Hashes of both halves; of an odd number of words also with the middle at the other side.

    Lines of n and n+1 words that are one edit apart share the first n//2 words or the last n - n//2.
    """
    a, b = lines.starts, lines.ends
    n = b - a
    first, last = np.uint64(1), np.uint64(2)
    return np.column_stack([mixed(lines.of(a, a + n // 2) + first), mixed(lines.of(a, a + np.maximum(n - 1, 0) // 2) + first),
                            mixed(lines.of(a + n // 2, b) + last), mixed(lines.of(b - n // 2, b) + last)])


def deletion_variants(lines: DataFrame) -> DataFrame:
    """For ``lines`` (node, line) the hashed key of each line without its word ``at``, and whole with ``at`` -1."""
    def emit(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 5000):
                part = batch.slice(first, 5000)
                hashed = HashedLines(part.column("line").to_pylist())
                size = hashed.ends - hashed.starts
                row = np.repeat(np.arange(len(size)), size)
                start, end, cut = hashed.starts[row], hashed.ends[row], np.arange(len(hashed.words)) if len(row) else np.zeros(0, int)
                without = mixed(hashed.joined(start, cut, cut + 1, end))
                whole = mixed(hashed.joined(hashed.starts, hashed.ends, hashed.ends, hashed.ends))
                node = part.column("node").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([without, whole]).view(np.int64)), pa.array(np.concatenate([cut - start, np.full(len(size), -1)]), pa.int32()),
                     pa.array(np.concatenate([node[row], node]))], ["key", "at", "node"])

    return lines.select("node", "line").mapInArrow(emit, "key long, at int, node long")


def one_edit_apart(left: str, right: str) -> bool:
    """Whether at most one word has to be inserted, deleted or replaced."""
    a, b = left.lower().split(), right.lower().split()
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def _near_earlier(docs: DataFrame, classes: DataFrame, min_words: int) -> DataFrame:
    """The nodes of ``classes`` that are one edit from a line whose first place is earlier."""
    long = classes.where(F.col("words") >= min_words)
    keys = long.select("node", F.explode(F.array_distinct("keys")).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    close = long.join(keys.join(shared, "key").select("node").distinct(), "node")
    lines = materialize(line_texts(docs, close), "close_lines")
    variants = materialize(deletion_variants(lines), "variants")

    # Lines with one word replaced share the variant without it; the first of them is the earliest.
    replaced = variants.where("at >= 0").groupBy("key", "at").agg(F.min("node").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    by_replacing = variants.join(replaced, ["key", "at"]).select("node", "other")
    whole = variants.where("at = -1").select("key", F.col("node").alias("other"))
    matched = variants.where("at >= 0").join(whole, "key")
    by_deleting = matched.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    pairs = by_replacing.unionByName(by_deleting).where("node <> other").distinct()
    both = pairs.join(lines, "node").join(lines.toDF("other", "other_line"), "other")

    def verify(batches):
        for batch in batches:
            right = [one_edit_apart(a, b) for a, b in zip(batch.column("line").to_pylist(), batch.column("other_line").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("node").filter(pa.array(right, pa.bool_()))], ["node"])

    return both.select("node", "line", "other_line").mapInArrow(verify, "node long").distinct()


def drop_repeated_lines(docs: DataFrame, min_words_edited: int = 5) -> DataFrame:
    """``docs`` (doc_id, text) without lines that stand earlier in the corpus; adds n_lines and n_removed.

    Earlier means a smaller doc_id, or the same document above.  A line goes
    when an equal one stands earlier (letter case and spacing aside), and one of
    ``min_words_edited`` words also when another of that many is within one word
    of it: from five words on, one word is at most a fifth of the line.  Blank
    lines stay.  Lines are judged on the input, not on what is left.
    """
    ship_package(docs.sparkSession)
    lines = materialize(described_lines(docs, _halves), "described_lines")
    classes = distinct_lines(lines)
    near = _near_earlier(docs, classes, min_words_edited).withColumn("near", F.lit(True))
    repeated = classes.join(near, "node", "left").where("places > 1 or near").select("one", "two", "first", "near")
    removed = lines.join(repeated, ["one", "two"]).where(F.coalesce("near", F.lit(False)) | (F.struct(*PLACE) != F.col("first")))
    return without_lines(docs, removed.select(*PLACE))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the lines that it is the first to hold."""
    return drop_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
