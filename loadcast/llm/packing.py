"""Packing tokenized documents into sequences of a fixed length.

The number of different piece lengths is bounded by the sequence length, so
the packing itself is planned on a histogram of lengths: first combinations of
one, two or three lengths that exactly fill what a piece leaves free, then
best fit for the rest.  The plan says which ranks of each length go to which
sequences, and the pieces look themselves up by (length, rank) in their tasks.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.text_batches import SLICE_BYTES, slices
from loadcast.session import ship_package
from loadcast.sources.tables import read_table
from loadcast.workspace import materialize

SEQUENCE_TOKENS = 2048
RANK_BITS = 40


class WordTokens:
    """Token ids of texts by a tokenizer that ignores blanks and letter case and never joins letters with punctuation.

    The ids of a text are then those of its words in a row, and natural text repeats
    its words.  What a word was found to be is kept for the next texts; when ``limit`` words
    are kept, only those of the latest texts stay.
    """

    #: Longer words hardly repeat.
    MOST_CHARS = 100

    def __init__(self, path: str, limit: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = False
        self._model = self._tokenizer.model
        self._limit, self._known = limit, {}

    def _ids(self, words: list[str]) -> list[bytes]:
        simple, other = [], []
        for word in words:
            if word not in self._known:
                (simple if word.isascii() and word.isalpha() and word.islower() else other).append(word)
        # Words of plain letters need no normalizing or splitting, which takes longer than finding their tokens.
        new = {word: array("I", [token.id for token in self._model.tokenize(word)]).tobytes() for word in simple}
        new |= {word: array("I", e.ids).tobytes() for word, e in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False))}
        ids = [new[word] if word in new else self._known[word] for word in words]
        if len(self._known) + len(new) > self._limit:
            new, self._known = dict(zip(words, ids)), {}
        self._known.update((word, found) for word, found in new.items() if len(word) <= self.MOST_CHARS)
        return ids

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and after how many of them each text ends."""
        # Special tokens such as <|endoftext|> are told by their case, so texts that may hold one stay as they are.
        texts = pc.fill_null(texts, "")
        simple = pc.ascii_lower(texts)
        for apart in (r"([a-z])([!-&(-/:-@\[-`{-~])", r"([!-&(-/:-@\[-`{-~])([a-z])"):
            simple = pc.replace_substring_regex(simple, apart, r"\1 \2")
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, simple))
        del texts, simple
        listed = words.flatten().dictionary_encode()
        found = self._ids(listed.dictionary.to_pylist())
        flat, size = np.frombuffer(b"".join(found), np.uint32), np.array([len(ids) // 4 for ids in found], np.int64)
        word = listed.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[word])])
        start = (np.cumsum(size) - size)[word]
        # One index of 32 bits per token, as a task holds these beside its texts.
        at = np.repeat((start - ends[:-1]).astype(np.int32), size[word])
        at += np.arange(ends[-1], dtype=np.int32)
        return flat[at], ends[np.cumsum(pc.list_value_length(words).to_numpy())]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS,
                     tokenizer_dir: str | None = None, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length and the CRC-32 of its ids.

    A document's ids end with ``end_id``; a null or empty text has only that
    id.  Documents over ``max_tokens`` ids are cut into pieces of that size.
    """
    ship_package(docs.sparkSession)

    def tokenize(batches):
        tokens = _word_tokens(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer_file))
        for batch in slices(batches, size=SLICE_BYTES // 2):
            ids, ends = tokens.of(batch.column("text"))
            ids = np.insert(ids, ends, end_id).astype("<u4", copy=False)
            length = np.diff(ends, prepend=0) + 1
            first = np.cumsum(length) - length
            pieces = -(-length // max_tokens)
            row = np.repeat(np.arange(len(length)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * max_tokens
            size = np.minimum(length[row] - start, max_tokens)
            data = memoryview(ids).cast("B")
            checks = [zlib.crc32(data[4 * at:4 * (at + n)]) for at, n in zip((first[row] + start).tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(checks, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(tokenize, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths, how often), for ``counts`` pieces of each length.

    Longest lengths come first.  What a piece leaves free is filled exactly by
    one, two or three available lengths while there are any; pieces without
    such a complement are placed by best fit.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...]) -> None:
        times = min(int(left[n]) // lengths.count(n) for n in set(lengths))
        for n in lengths:
            left[n] -= times
        if times:
            plan.append((lengths, times))

    def pair(gap: int) -> tuple[int, int] | None:
        """Two available lengths that sum to ``gap``, the most different ones."""
        large = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = np.flatnonzero((left[large] > 0) & (left[gap - large] > (2 * large == gap)))
        return (int(large[fits[0]]), gap - int(large[fits[0]])) if len(fits) else None

    def complement(gap: int) -> tuple[int, ...] | None:
        if gap == 0:
            return ()
        if left[gap] > 0:
            return (gap,)
        if found := pair(gap):
            return found
        for third in np.flatnonzero(left[1:gap - 1])[::-1] + 1:
            left[third] -= 1
            found = pair(gap - int(third))
            left[third] += 1
            if found:
                return (int(third), *found)
        return None

    rest: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            left[length] -= 1
            found = complement(capacity - length)
            left[length] += 1
            if found is None:
                rest[length] = int(left[length])
                left[length] = 0
            else:
                take((length, *found))

    gaps: list[int] = []  # sorted; open holds the sequences of each gap
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put_back(lengths: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in open_:
            gaps.insert(bisect_left(gaps, gap), gap)
            open_[gap] = []
        open_[gap].append((lengths, times))

    for length, count in rest.items():
        while count:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                fit = capacity // length
                if count >= fit:
                    put_back((length,) * fit, count // fit)
                    count %= fit
                else:
                    put_back((length,) * count, 1)
                    count = 0
                continue
            gap = gaps[at]
            lengths, times = open_[gap].pop()
            if not open_[gap]:
                del open_[gap], gaps[at]
            used = min(times, count)
            put_back((*lengths, length), used)
            if times > used:
                put_back(lengths, times - used)
            count -= used
    return plan + [found for some in open_.values() for found in some]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, spread: int | None = None) -> DataFrame:
    """``pieces`` with the sequence that each goes to (sequence_id) and its place there (offset).

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``) and must give
    the same rows when read again, so pass a written table.  Only the counts of
    the at most ``capacity`` lengths come to the driver.  Pieces of one length
    are ranked in ``spread`` parts, at least as many as the session shuffles into, so a very common length has no single task.
    """
    spread = spread or max(64, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    keys, bases, offsets, sequence, ranks = [], [], [], 0, dict.fromkeys(counts, 0)
    for lengths, times in plan_packing(counts, capacity):
        offset = 0
        for length in lengths:
            keys.append((length << RANK_BITS) + ranks[length])
            bases.append(sequence - ranks[length])
            offsets.append(offset)
            ranks[length] += times
            offset += length
        sequence += times
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    plan = pieces.sparkSession.sparkContext.broadcast(
        tuple(np.array(x, np.int64)[order] for x in (keys, bases, offsets)))

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)).alias("_part")
    dealt = pieces.select("*", part)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_part").count()
    starts = sizes.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    ranked = (dealt.withColumn("_rank", within).join(starts, ["length", "_part"])
              .select(*pieces.columns, (F.col("_first") + F.col("_rank")).alias("_rank")))

    def place(batches):
        starts_at, base, offset = plan.value
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rank = table["_rank"].to_numpy()
            at = np.searchsorted(starts_at, (table["length"].to_numpy() << RANK_BITS) + rank, side="right") - 1
            yield from (table.drop_columns(["_rank"]).append_column("sequence_id", pa.array(base[at] + rank))
                        .append_column("offset", pa.array(offset[at])).to_batches())

    kept = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{kept}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut into pieces of at most 2048 tokens and packed into as few sequences."""
    pieces = tokenized_pieces(read_table(spark, tables, "documents"), "word_bpe_49k.json")
    return pack(materialize(pieces, "pieces"))
