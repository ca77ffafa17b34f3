"""Language identification with string kernels.

Two texts are compared by the character n-grams of one to three characters
that both contain (a blended spectrum of presence kernels, each normalized by
the number of different n-grams).  A bounded sample of labelled documents
fits one ridge regression per language against all others, in the space that
a fixed set of landmark texts spans (Nystroem approximation).  As the kernel is
a product of presence vectors, landmarks and weights multiply into one matrix,
and scoring a batch is one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.text_batches import slices
from loadcast.session import ship_package
from loadcast.sources.tables import read_table

UNDETERMINED = "und"
#: Hash range of the n-grams of one, two and three characters.
WIDTHS = (1024, 4096, 8192)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per n-gram slot, one column per language


def _presence(texts: list[str]) -> np.ndarray:
    """For each text, which hashed n-grams of each width it contains (0 or 1)."""
    texts = [text.lower() for text in texts]
    joined = "\n".join(texts) + "\n\n\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(text) + 1 for text in texts])
    row = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)).astype(np.int64)
    found = np.zeros((len(texts), sum(WIDTHS)), np.uint8)
    flat, first = found.reshape(-1), 0
    size = len(row)
    gram = np.zeros(size, np.uint64)
    for n, width in enumerate(WIDTHS):
        # An n-gram that reaches into the next text starts or ends in the line break between them.
        gram = gram * np.uint64(1_000_003) + codes[n:n + size]
        slot = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - width.bit_length())
        inside = slice(None) if n == 0 else np.flatnonzero(row == np.append(row[n:], np.full(n, -1)))
        flat[row[inside] * found.shape[1] + first + slot[inside].astype(np.int64)] = 1
        first += width
    return found


def _normalized(found: np.ndarray) -> np.ndarray:
    """Presence vectors whose products are the mean of the normalized kernels."""
    out, first = found.astype(np.float32), 0
    for width in WIDTHS:
        part = out[:, first:first + width]
        part /= np.sqrt(np.maximum(part.sum(1, keepdims=True), 1) * len(WIDTHS))
        first += width
    return out


def fit_language_model(docs: DataFrame, sample_rows: int = 3000, landmarks: int = 300, ridge: float = 0.1) -> LanguageModel:
    """Fit on a sample of the labelled rows of ``docs`` (doc_id, text, lang).

    At most ``sample_rows`` documents are used, as many of each language, the
    ones whose hashed doc_id is lowest.  They come to the driver as n-gram
    presence bits of fixed size, not as texts.  Rows without a letter or label
    teach nothing; with no labelled row the model knows no language.
    """
    ship_package(docs.sparkSession)
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    languages = docs.where(F.col("lang").isNotNull()).select("lang").distinct().count()
    each = max(1, sample_rows // max(1, languages))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= each)
    sample = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")  # sample_rows ids at most

    def features(batches):
        for batch in slices(batches):
            bits = np.packbits(_presence(batch.column("text").to_pylist()), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())],
                                             ["doc_id", "lang", "bits"])

    rows = sorted(sample.mapInArrow(features, "doc_id long, lang string, bits binary").collect(), key=lambda r: (r["doc_id"], r["lang"], r["bits"]))
    known = sorted({r["lang"] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((sum(WIDTHS), 0), np.float32))
    seen = _normalized(np.unpackbits(np.array([np.frombuffer(r["bits"], np.uint8) for r in rows]), axis=1, count=sum(WIDTHS)))
    by_language = {lang: [k for k, r in enumerate(rows) if r["lang"] == lang] for lang in known}
    marks = seen[[k for own in by_language.values() for k in own[:max(1, landmarks // len(known))]]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    large = values > 1e-6 * values[-1]
    to_space = vectors[:, large] / np.sqrt(values[large])
    inputs = np.column_stack([seen @ marks.T @ to_space, np.ones(len(rows))])
    share = np.array([len(by_language[r["lang"]]) for r in rows], np.float64)
    balance = (1 / share)[:, None] * len(rows) / len(known)
    target = np.where(np.array([r["lang"] for r in rows])[:, None] == np.array(known)[None, :], 1.0, -1.0)
    penalty = np.diag([*np.full(inputs.shape[1] - 1, ridge), 1e-6])
    solved = np.linalg.solve(inputs.T @ (inputs * balance) + penalty, inputs.T @ (target * balance))
    weights = marks.T @ (to_space @ solved[:-1])
    return LanguageModel(known, np.vstack([weights, solved[-1:]]).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from nothing but the whole text.

    Null texts and texts without a letter are ``und`` with score 0.  Columns of
    these names that ``docs`` has already are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    ship_package(docs.sparkSession)
    names = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size for each language

    def score(batches):
        languages, weights = np.array([*sent.value.languages, UNDETERMINED], object), sent.value.weights
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            best, value = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
            known = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text))] if len(languages) > 1 else []
            for first in range(0, len(known), 500):
                some = known[first:first + 500]
                scores = _normalized(_presence([texts[k] for k in some])) @ weights[:-1] + weights[-1]
                best[some] = scores.argmax(1)
                value[some] = np.clip((scores.max(1) + 1) / 2, 0, 1)
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(languages[best], pa.string()), pa.array(value)], [*names, "lang_pred", "score"])

    return docs.mapInArrow(score, ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes), "lang_pred string", "score double"]))


def held_out() -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _length_class(text: str = "text") -> Column:
    return F.floor(F.log2(F.greatest(F.length(text), F.lit(1)))).cast("int")


def least_scores(docs: DataFrame, model: LanguageModel, share: float = 0.001, margin: float = 0.05) -> Column:
    """The score below which a text belongs to none of the languages of ``model``.

    All but ``share`` of the labelled rows of ``docs`` are above it by ``margin``; these should
    be rows that the model did not learn from.  Short texts score lower, so each class of
    lengths between two powers of two has its own bound; classes without a labelled row have none.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text")
    scored = predict_language(labelled, model).groupBy(_length_class().alias("size")).agg(F.percentile_approx("score", share, 10_000).alias("least"))
    bounds = F.create_map(*[F.lit(value) for row in scored.collect() for value in row])  # at most 31 classes
    return F.coalesce(F.try_element_at(bounds.cast("map<int, double>"), _length_class()) - margin, F.lit(0.0))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model fitted on three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    model = fit_language_model(docs.where(~held_out()))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
