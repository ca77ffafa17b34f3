"""Quality rules by tokenizer fertility: text that a public vocabulary splits unlike other text of its language goes.

Three measures say how a vocabulary takes a text: characters per token, the
share of tokens that are single bytes, and the entropy of its tokens.  A measure is
rejected far outside the middle half of what all documents of the language have.
Entropy grows with length, so it and the characters per token are compared
within classes of similar length.  Before that, simple rules on words leave out short and repetitive texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.text_batches import slices
from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ship_package
from loadcast.sources.tables import read_table
from loadcast.workspace import materialize

LEAST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = b"#*$%&|<>"
#: Each measure with the least width that counts as the middle half of its class, so that classes of like texts reject no others.
MEASURES = {"chars_per_token": 0.04, "byte_share": 0.02, "token_entropy": 0.1}
#: A band reaches this many widths of the middle half beyond it.
REACH = 2.5


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    at = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    pairs = np.unique(at[:-2] * len(numbers) + at[1:-1], return_inverse=True)[1]
    _, runs, counts = np.unique(pairs * len(numbers) + at[2:], return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    first = np.flatnonzero(counts[runs] > 1)
    for k in range(3):
        covered[first + k] = True
    return int(covered.sum())


def word_measures(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their code points and symbols, lines that repeat an earlier one, and repeated words."""
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


@lru_cache(maxsize=1)
def _vocabulary(path: str):
    """A SentencePiece model and which of its ids stand for single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(k) for k in range(model.get_piece_size())])


def token_measures(ids: list[int], chars: int, is_byte: np.ndarray) -> tuple[int, float | None, float | None, float | None]:
    """Number of tokens, characters per token, share of bytes among them, and their entropy in bits."""
    if not ids:
        return 0, None, None, None
    found = np.array(ids)
    counts = np.unique(found, return_counts=True)[1]
    return len(ids), chars / len(ids), float(is_byte[found].mean()), float(np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids))


def measured_documents(docs: DataFrame, language: str | Column = "lang", vocabulary: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, language and all measures of every row of ``docs``; a null text has no words."""
    ship_package(docs.sparkSession)
    longs = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")

    def measure(batches):
        model, is_byte = _vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary))
        for batch in slices(batches):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            words = [text.split() for text in texts]
            counted = [word_measures(text, found) for text, found in zip(texts, words)]
            ids = model.encode([b" ".join(found).decode() for found in words], num_threads=1)
            rows = [(*c, *token_measures(i, c[1], is_byte)) for c, i in zip(counted, ids)]
            kinds = [pa.int64()] * len(longs) + [pa.float64()] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("language"), *[pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]],
                                             ["doc_id", "language", *longs, *MEASURES])

    language = F.col(language) if isinstance(language, str) else language
    return docs.select(F.col("doc_id").cast("long"), language.cast("string").alias("language"), "text").mapInArrow(
        measure, "doc_id long, language string, " + ", ".join([f"{c} long" for c in longs] + [f"{c} double" for c in MEASURES]))


def within_bands(measured: DataFrame, accepted: DataFrame, by: list[str], measures: list[str], reach: float = REACH) -> DataFrame:
    """``measured`` with a column for each measure: whether it lies within the band of its group in ``accepted``.

    Copies have equal measures and count once, so a text that stands very often narrows no band.
    """
    middle = accepted.select(*by, *MEASURES).distinct().groupBy(*by).agg(
        *[F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000)).alias(f"_{m}") for m in measures])
    bands = materialize(middle.withColumnsRenamed({c: f"_by_{c}" for c in by}), "rejection_bands")
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
    inside = []
    for m in measures:
        low, high = F.col(f"_{m}")[0], F.col(f"_{m}")[1]
        width = reach * F.greatest(high - low, F.lit(MEASURES[m]))
        inside.append(F.coalesce(F.col(m).between(low - width, high + width), F.lit(False)).alias(f"{m}_fits"))
    return measured.join(broadcast_if_small(bands, 100_000), same, "left").select(*measured.columns, *inside)


def judged_documents(docs: DataFrame, language: str | Column = "lang", **vocabulary: str) -> DataFrame:
    """The measures of every row of ``docs`` (doc_id, text and a language), base_failed and kept.

    base_failed marks texts of fewer than 50 words and those where runs of three repeated words
    cover more than half of the words.  Others are kept if all measures of the vocabulary lie within the bands
    of their language and length.  Rows without a language form a group of their own.
    Rows are judged one by one, so repeated ids stay apart; other columns are not read.
    """
    measured = measured_documents(docs, language, **vocabulary)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    sized = materialize(measured.select("*", failed.alias("base_failed"), F.floor(F.log2("n_tokens")).cast("int").alias("size")), "measured_documents")
    passed = sized.where("not base_failed")
    judged = within_bands(sized, passed, ["language"], ["byte_share"])
    judged = within_bands(judged, passed, ["language", "size"], ["chars_per_token", "token_entropy"])
    kept = ~F.col("base_failed") & F.col("byte_share_fits") & F.col("chars_per_token_fits") & F.col("token_entropy_fits")
    return judged.select(*[c for c in sized.columns if c != "size"], kept.alias("kept"))


def documents_by_quality(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their measures and whether they are good enough to learn from."""
    return judged_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)
