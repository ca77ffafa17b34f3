"""Fill-in-the-middle examples: a document is cut at two line ends and its middle moves to the end.

A Fenwick tree over fixed blocks of a text's bytes stores how many lines end and
how many code points start in each block.  A binary-lifting descent finds the
block that holds a cut, and only that block is searched for the exact place.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.text_batches import slices
from loadcast.session import ship_package
from loadcast.sources.tables import read_table

BLOCK_BYTES = 4096
#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class TextBlocks:
    """Where the lines of a UTF-8 text end, by blocks."""

    def __init__(self, text: bytes, size: int = BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8)
        # Bytes 0x80 to 0xBF continue a code point.
        self._marks = np.stack([data == 0x0A, (data & 0xC0) != 0x80])
        self._size, self._bytes = size, len(data)
        counts = np.add.reduceat(self._marks, np.arange(0, len(data), size), axis=1, dtype=np.int64) if len(data) else np.zeros((2, 0), np.int64)
        sums = np.concatenate([np.zeros((2, 1), np.int64), counts.cumsum(1)], axis=1)
        node = np.arange(sums.shape[1])
        self._tree = sums - sums[:, node - (node & -node)]
        self.n_units = int(sums[0, -1]) + (len(data) > 0 and text[-1] != 0x0A)
        self.n_chars = int(sums[1, -1])

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points of the first ``units`` lines."""
        if units in (0, self.n_units):
            return (self._bytes, self.n_chars) if units else (0, 0)
        block, left, chars = 0, units, 0
        for power in reversed(range(self._tree.shape[1].bit_length())):
            after = block + (1 << power)
            if after < self._tree.shape[1] and self._tree[0, after] < left:
                block, left, chars = after, left - int(self._tree[0, after]), chars + int(self._tree[1, after])
        start = block * self._size
        lines, points = self._marks[:, start:start + self._size]
        end = int(np.flatnonzero(lines)[left - 1]) + 1
        return start + end, chars + int(np.count_nonzero(points[:end]))


def fill_in_middle(docs: DataFrame, seed: str = "7", percent: int = 100, suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """doc_id, n_units (lines), form, prefix_chars, middle_chars and the output text for every row of ``docs`` (doc_id, text).

    Cuts and form are drawn from a hash of ``seed`` and doc_id, so equal ids get
    equal draws.  Of all documents, ``percent`` in a hundred are rearranged:
    ``suffix_first`` in a hundred of those as suffix, prefix, middle (spm), the others as prefix,
    suffix, middle (psm).  The rest stay as they are (plain), as do empty
    texts and those that hold a marker; their prefix_chars and middle_chars are null.  A null text counts
    as empty and a null doc_id as an empty id.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    start, suffix_start, middle_start = (m.encode() for m in markers)

    def arrange(batches):
        for batch in slices(batches):
            rows = []
            for text, draws in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("draws").to_pylist()):
                text = text or b""
                blocks = TextBlocks(text)
                if not text or draws[2] % 100 >= percent or any(m.encode() in text for m in markers):
                    rows.append((blocks.n_units, "plain", None, None, text))
                    continue
                (first, prefix_chars), (second, both_chars) = (blocks.cut(u) for u in sorted(d % (blocks.n_units + 1) for d in draws[:2]))
                prefix, middle, suffix = text[:first], text[first:second], text[second:]
                spm = draws[3] % 100 < suffix_first
                parts = (suffix_start, suffix, start, prefix) if spm else (start, prefix, suffix_start, suffix)
                rows.append((blocks.n_units, "spm" if spm else "psm", prefix_chars, both_chars - prefix_chars, b"".join((*parts, middle_start, middle))))
            n, form, prefix_chars, middle_chars, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix_chars, pa.int64()),
                 pa.array(middle_chars, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    return docs.select(F.col("doc_id").cast("long"), "text", draws.alias("draws")).mapInArrow(
        arrange, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: str | Column = "output", form: str | Column = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The document's own text, rebuilt from its arranged output."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def documents_for_infilling(spark: SparkSession, tables: str) -> DataFrame:
    """All documents cut at line ends, half of them with the suffix first: hashes of each output and of the text rebuilt from it."""
    arranged = fill_in_middle(read_table(spark, tables, "documents"))
    return arranged.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(original_text().cast("binary"), 256).alias("restored_sha256"))
