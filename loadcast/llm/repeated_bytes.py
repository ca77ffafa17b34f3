"""Removing every byte covered by a long string that already stands earlier in the corpus.

A window is a string of ``length`` bytes.  Its anchor is the smallest hash of
the 32-byte strings in it, so equal windows have equal anchors, and successive
windows mostly share theirs: a document is a few runs of windows with one
anchor each.  Only runs whose anchor occurs again can hold repeated windows.
Their bytes are brought together by anchor, and a suffix sort of all windows
puts equal ones side by side.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.shingles import mixed, powers, prefix_hashes
from loadcast.llm.suffix_order import SuffixOrder
from loadcast.llm.text_batches import slices
from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ship_package
from loadcast.sources.tables import read_table
from loadcast.workspace import materialize

ANCHOR_BYTES = 32
#: Windows of one run at most; longer runs (one character again and again) are cut.
RUN_WINDOWS = 1000
#: Text hashed at a time, so that its hashes stay in the processor's cache.
SLICE_BYTES = 1 << 18
#: Bytes of the runs that one task sorts at a time.
BUNDLE_BYTES = 2 << 20
#: Different runs with one anchor beyond which its windows are dealt out singly.
HOT_RUNS = 10_000


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` successive values."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[:-(width - reach)], values[width - reach:]) if width > reach else values


def _windows(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash at each position, and for each window its anchor and whether it ends in the text where it starts."""
    prefixes = prefix_hashes(data)
    hashes = mixed((prefixes[ANCHOR_BYTES:] - prefixes[:-ANCHOR_BYTES]) * powers(len(prefixes))[1][:len(data) - ANCHOR_BYTES + 1])
    lowest = _sliding(np.minimum, hashes, length - ANCHOR_BYTES + 1)
    return hashes, lowest, np.repeat(bounds[1:], np.diff(bounds))[:len(lowest)] >= np.arange(length, length + len(lowest))


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """text and hash of every position that is the anchor of a window."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, lowest, inside = _windows(data, bounds, length)
    rim = np.zeros(length - ANCHOR_BYTES, np.uint64)
    greatest = _sliding(np.maximum, np.concatenate([rim, np.where(inside, lowest, np.uint64(0)), rim]), length - ANCHOR_BYTES + 1)
    at = np.flatnonzero(greatest == hashes)
    return np.searchsorted(bounds, at, side="right") - 1, hashes[at].view(np.int64)


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """text, start, windows and anchor of each run, for texts between ``bounds`` of ``data``; then the hash at each position."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    hashes, lowest, inside = _windows(data, bounds, length)
    count = len(lowest)
    change = np.ones(count, bool)
    # Windows of different texts have some between them that cross the border.
    change[1:] = (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(change)
    size = np.diff(np.append(start, count))
    start, size = start[inside[start]], size[inside[start]]
    parts = -(-size // RUN_WINDOWS)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(start, parts) + part * RUN_WINDOWS
    windows = np.minimum(np.repeat(start + size, parts) - first, RUN_WINDOWS)
    text = np.searchsorted(bounds, first, side="right") - 1
    return text, first - bounds[text], windows, lowest[first].view(np.int64), hashes.view(np.int64)


def _bytes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    blobs = [(text or "").encode() for text in batch.column("text").to_pylist()]
    return np.frombuffer(b"".join(blobs), np.uint8), np.cumsum([0, *map(len, blobs)])


def _documents(docs: DataFrame) -> DataFrame:
    """Rows with equal doc_id and text count as one document; a null id is the smallest."""
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("version"), "text")


def _repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """doc and its anchors that occur more than once in the corpus."""
    def find(batches):
        for batch in slices(batches, size=SLICE_BYTES):
            text, anchor = anchors(*_bytes_of(batch), length)
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(text)), pa.array(anchor)], ["doc", "anchor"])

    found = docs.select("doc", "text").mapInArrow(find, "doc long, anchor long")
    # Read back from a table, so that adaptive execution can split a very common anchor in the join.
    again = materialize(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "again")
    return materialize(found.join(again, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors")), "anchors")


def _chosen_runs(batch: pa.RecordBatch, length: int):
    """The bytes of a batch and its runs whose anchor is listed for their document."""
    data, bounds = _bytes_of(batch)
    text, start, windows, anchor, hashes = anchored_runs(data, bounds, length)
    listed = batch.column("anchors").to_pylist()
    row = np.repeat(np.arange(len(listed)), [len(x or ()) for x in listed])
    wanted = np.array([a for x in listed for a in x or ()], np.int64).view(np.uint64)
    key = lambda rows, anchors: mixed(anchors + mixed(rows.astype(np.uint64) + np.uint64(1)))
    chosen = np.isin(key(text, anchor.view(np.uint64)), key(row, wanted)) if len(wanted) else np.zeros(len(text), bool)
    return data, bounds, text[chosen], start[chosen], windows[chosen], anchor[chosen], hashes


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """anchor, bytes and place of every run with a repeated anchor, and whether the anchor stands in it once.

    Equal windows hold their anchor at the same offset, so a run with one anchor has no two of them.
    """
    def cut(batches):
        for batch in slices(batches, size=SLICE_BYTES):
            data, bounds, text, start, windows, anchor, hashes = _chosen_runs(batch, length)
            sizes = windows + length - 1
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[text] + start - (ends - sizes), sizes)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            met = np.append(0, np.cumsum(np.append(hashes, np.zeros(ANCHOR_BYTES, np.int64))[at] == np.repeat(anchor, sizes)))
            content = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])
            yield pa.RecordBatch.from_arrays([pa.array(anchor), content, batch.column("doc").take(pa.array(text)), batch.column("version").take(pa.array(text)),
                                              pa.array(start, pa.int64()), pa.array(np.diff(met[offsets]) == 1)],
                                             ["anchor", "content", "doc", "version", "start", "once"])

    return docs.mapInArrow(cut, "anchor long, content binary, doc long, version long, start long, once boolean")


def _first_windows(runs: DataFrame, length: int, hot_runs: int) -> DataFrame:
    """Per document the windows of repeated anchors that stand nowhere earlier: start and a bit for each window."""
    different = materialize(runs.groupBy("anchor", "content").agg(F.min(F.struct("doc", "version", "start")).alias("first"), F.min("once").alias("once"))
                            .select("anchor", "content", "first.*", "once"), "runs")
    # Few anchors can be that common, so their list is mostly small enough to send to every task.
    common = broadcast_if_small(materialize(different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > hot_runs).select("anchor"), "hot"), 20_000)
    hot = different.join(common, "anchor")
    single = hot.select("*", F.posexplode(F.sequence(F.lit(1), F.length("content") - (length - 1))).alias("offset", "from"))
    window = single.select(F.expr(f"substring(content, from, {length})").alias("content"), "doc", "version", (F.col("start") + F.col("offset")).alias("start"))
    windows = window.groupBy("content").agg(F.min(F.struct("doc", "version", "start")).alias("first"))
    ready = (different.join(common, "anchor", "left_anti")
             .unionByName(windows.select(F.xxhash64("content").alias("anchor"), "content", "first.*", F.lit(True).alias("once"))))
    total = different.agg(F.coalesce(F.sum(F.length("content")), F.lit(0))).first()[0]
    bundle = F.pmod(F.xxhash64("anchor"), F.lit(1 + total // BUNDLE_BYTES)).alias("bundle")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        blobs = table["content"].to_pylist()
        sizes = np.array([len(b) for b in blobs])
        begin, count = np.cumsum(sizes) - sizes, sizes - length + 1
        first = np.cumsum(count) - count
        run = np.repeat(np.arange(len(blobs)), count)
        offset = np.arange(len(run)) - first[run]
        anchor = table["anchor"].to_numpy()
        change = np.diff(anchor) != 0
        # Windows of a run that is the only one with its anchor, and holds it once, are all different.
        alone = table["once"].to_numpy() & np.append(True, change) & np.append(change, True)
        suffixes = SuffixOrder(np.frombuffer(b"".join(blobs), np.uint8), length)
        open_ = np.flatnonzero(~alone[run])
        order = open_[suffixes.sorted((begin[run] + offset)[open_], anchor[run][open_])]
        new = ~suffixes.equal_next((begin[run] + offset)[order])
        doc, version = table["doc"].to_numpy(), table["version"].to_numpy()
        by_document = np.lexsort((version, doc))
        document = np.zeros(len(doc), np.int64)
        document[by_document[1:]] = np.cumsum((np.diff(doc[by_document]) != 0) | (np.diff(version[by_document]) != 0))
        place = (document[run] << 40) + table["start"].to_numpy()[run] + offset
        kept = np.ones(len(run), np.uint8)
        if len(order):
            starts = np.flatnonzero(new)
            earliest = np.repeat(np.minimum.reduceat(place[order], starts), np.diff(np.append(starts, len(order))))
            kept[order] = place[order] == earliest
        some = np.flatnonzero(np.add.reduceat(kept, first, dtype=np.int64))
        bits = [np.packbits(kept[first[k]:first[k] + count[k]]).tobytes() for k in some]
        chosen = table.select(["doc", "version", "start"]).take(pa.array(some))
        return chosen.append_column("bits", pa.array(bits, pa.binary()))

    found = ready.select("*", bundle).groupBy("bundle").applyInArrow(compare, "doc long, version long, start long, bits binary")
    return found.groupBy("doc").agg(F.collect_list(F.struct("version", "start", "bits")).alias("firsts"))


def drop_repeated_bytes(docs: DataFrame, length: int = 100, hot_runs: int = HOT_RUNS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the bytes that stay) for every row of ``docs`` (doc_id, text).

    A byte goes when a string of ``length`` (over 32) bytes that covers it also
    starts earlier: in a document with a smaller doc_id, or in the same one.
    Strings are judged on the input and never cross documents; a null text is
    empty.  Cuts may fall within a character, so kept is binary.
    """
    ship_package(docs.sparkSession)
    docs = _documents(docs)
    repeated_anchors = _repeated_anchors(docs, length)
    firsts = _first_windows(_runs(docs.drop("doc_id").join(repeated_anchors, "doc"), length), length, hot_runs)

    def remove(batches):
        for batch in slices(batches, size=SLICE_BYTES):
            data, bounds, text, start, windows, *_ = _chosen_runs(batch, length)
            repeated = np.zeros(len(data) + 1, np.int32)
            np.add.at(repeated, bounds[text] + start, 1)
            np.add.at(repeated, bounds[text] + start + windows, -1)
            repeated = np.cumsum(repeated[:-1]) > 0
            for row, (version, listed) in enumerate(zip(batch.column("version").to_pylist(), batch.column("firsts").to_pylist())):
                for first in listed or ():
                    if first["version"] != version:
                        continue
                    at = bounds[row] + first["start"]
                    bits = np.unpackbits(np.frombuffer(first["bits"], np.uint8)).astype(bool)[:len(data) - at]
                    repeated[at:at + len(bits)] &= ~bits
            cover = np.zeros(len(data) + 1, np.int32)
            at = np.flatnonzero(repeated)
            cover[at] += 1
            np.subtract.at(cover, at + length, 1)
            gone = np.cumsum(cover[:-1]) > 0
            rows = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                mask = gone[a:b]
                rows.append((int(b - a), int(mask.sum()), int(np.diff(mask, prepend=False).astype(int)[mask].sum()) if b > a else 0, data[a:b][~mask].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Both lists meet before the texts, and on the same key, so the texts are shuffled once.
    joined = docs.join(repeated_anchors.join(firsts, "doc", "left"), "doc", "left").select("doc_id", "version", "text", "anchors", "firsts")
    return joined.mapInArrow(remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without strings of 100 bytes that stand earlier, the rest as its SHA-256."""
    found = drop_repeated_bytes(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
