"""Lines of documents as rows: where they stand, which are equal, and documents without some of them.

A line's place is its document (doc_id and a hash of the text, so that rows
which share an id stay apart) and its number from 0.  Rows equal in both count
as one document.  A null doc_id counts as the smallest.  Where a pattern ``cut``
is given, the parts into which it splits each line take the place of lines.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.shingles import mixed, powers, prefix_hashes, range_hashes, word_hashes
from loadcast.llm.text_batches import HASHED_BYTES, slices
from loadcast.operators.joins import broadcast_if_small
from loadcast.workspace import materialize

PLACE = ["doc", "version", "at"]
_NO_ID = -(1 << 63)
#: Numbers from one line to the next where lines are cut into parts.
_LINE = 1 << 32


def _document_key() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("version")]


def _numbered(text: str, cut: str | None) -> list[tuple[int, str]]:
    lines = enumerate(text.split("\n"))
    return list(lines) if cut is None else [(n * _LINE + k, part) for n, line in lines for k, part in enumerate(re.split(cut, line))]


class HashedLines:
    """Word hashes of many lines, and hashes of any range of their words."""

    def __init__(self, lines: list[str]):
        self.words, bounds = word_hashes(lines)
        self.starts, self.ends = bounds[:-1], bounds[1:]
        self._prefixes = prefix_hashes(self.words)
        self._again = prefix_hashes(mixed(self.words))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed(range_hashes(self._prefixes, starts, ends) + (ends - starts).astype(np.uint64))

    def joined(self, start: np.ndarray, cut: np.ndarray, again: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``start`` to ``cut`` followed by those from ``again`` to ``end``."""
        head, tail = range_hashes(self._prefixes, start, cut), range_hashes(self._prefixes, again, end)
        return head + tail * powers(len(self._prefixes))[0][cut - start]

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of each whole line."""
        return self.of(self.starts, self.ends), mixed(range_hashes(self._again, self.starts, self.ends))


def _hashed(batches: Iterator[pa.RecordBatch], cut: str | None) -> Iterator[tuple]:
    """For each slice of texts: the slice, its lines that are not blank (row, number and text of each) and their hashes."""
    for batch in slices(batches, size=HASHED_BYTES):
        places = [(row, at, line) for row, text in enumerate(batch.column("text").to_pylist()) for at, line in _numbered(text or "", cut) if line.encode().strip()]
        if places:
            row, at, flat = zip(*places)
            yield batch, row, at, flat, HashedLines(flat)


def line_keys(docs: DataFrame, keys: Callable[[HashedLines], tuple[np.ndarray, np.ndarray]], cut: str | None = None) -> DataFrame:
    """key and one (the first digest of its line) for all that ``keys`` finds: numbers of lines, and a key of each."""
    def emit(batches):
        for *_, lines in _hashed(batches, cut):
            line, key = keys(lines)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(lines.digests()[0].view(np.int64)[line])], ["key", "one"])

    return docs.select("text").mapInArrow(emit, "key long, one long")


def described_lines(docs: DataFrame, keys: Callable[[list[str], HashedLines], np.ndarray] | None = None, cut: str | None = None) -> DataFrame:
    """A row for each line that is not blank: place, words, two digests and its keys, or its text (line) without ``keys``.

    Lines that differ only in the case of A-Z and in white space have equal digests.
    """
    def describe(batches):
        for batch, row, at, flat, lines in _hashed(batches, cut):
            one, two = lines.digests()
            if keys is None:
                last = pa.array(flat, pa.string())
            else:
                found = keys(flat, lines).view(np.int64)
                last = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row)), batch.column("version").take(pa.array(row)), pa.array(at, pa.int64()),
                 pa.array(lines.ends - lines.starts, pa.int32()), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), last],
                [*PLACE, "words", "one", "two", name])

    name, kind = ("line", "string") if keys is None else ("keys", "array<long>")
    return docs.select(*_document_key(), "text").mapInArrow(
        describe, f"doc long, version long, at long, words int, one long, two long, {name} {kind}")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """A row for each different line: node, the first place, how many places, words, and keys or line.

    Nodes are numbered in the order of first places, so the smaller of two stands earlier.
    """
    last = lines.columns[-1]
    classes = lines.groupBy("one", "two").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("places"),
                                              F.first("words").alias("words"), F.first(last).alias(last))
    return materialize(classes.orderBy("first").withColumn("node", F.monotonically_increasing_id()), "lines")


def line_texts(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """node and line (its text at the first place) for some rows of ``distinct_lines``."""
    wanted = classes.select("first.*", "node").groupBy("doc", "version").agg(F.collect_list(F.struct("at", "node")).alias("wanted"))

    def pick(batches):
        for batch in slices(batches):
            rows = [(place["node"], lines[place["at"]]) for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist())
                    for lines in [text.split("\n")] for place in wanted]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["node", "line"])

    # Equal rows hold the same lines; one of them is enough.
    texts = docs.select(*_document_key(), "text").join(wanted, ["doc", "version"]).mapInArrow(pick, "node long, line string")
    return texts.dropDuplicates(["node"])


def without_lines(docs: DataFrame, removed: DataFrame, cut: str | None = None, few: int = 0) -> DataFrame:
    """``docs`` with the lines at the places ``removed`` left out of text, n_lines before that, and n_removed.

    A line goes with its last part, and n_removed counts whole lines.  Columns of
    these names are replaced; other columns stay.  A null text stays null and has no lines.
    If at most ``few`` documents lose lines, the places go to all tasks and the texts are not shuffled.
    """
    gone = removed.groupBy("doc", "version").agg(F.collect_set("at").alias("_gone"))
    if few:
        gone = broadcast_if_small(materialize(gone, "removed_lines"), few)
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    keyed = docs.select(*kept, *[c.alias(f"_{n}") for c, n in zip(_document_key(), PLACE)])
    joined = keyed.join(gone.withColumnsRenamed({"doc": "_doc", "version": "_version"}), ["_doc", "_version"], "left")
    lines = F.split("text", "\n", -1)

    def rest(line: Column, number: Column) -> Column:
        if cut is None:
            return F.when(~F.array_contains("_gone", number.cast("long")), line)
        parts = F.filter(F.split(line, cut, -1), lambda _, k: ~F.array_contains("_gone", number * F.lit(_LINE) + k))
        return F.when(F.size(parts) > 0, F.array_join(parts, ""))

    left = F.filter(F.transform(lines, rest), lambda line: line.isNotNull())
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in kept],
                         F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
                         F.when(F.col("_gone").isNull(), 0).otherwise(F.size(lines) - F.size(left)).alias("n_removed"))
