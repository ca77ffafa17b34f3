"""From raw documents to packed training sequences, one written table after the other.

Each stage takes ``(spark, docs, tables_folder)`` and returns the documents that
it keeps, with the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.language import UNDETERMINED, fit_language_model, held_out, least_scores, predict_language
from loadcast.llm.line_dedup import drop_repeated_lines
from loadcast.llm.near_documents import near_duplicates
from loadcast.llm.packing import pack, tokenized_pieces
from loadcast.llm.surrogates import replace_entities
from loadcast.sources.tables import read_table
from loadcast.workspace import materialize


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; fills in a missing lang.

    A quarter of the labelled documents is kept from the model and tells how
    well a text of a known language scores at least.
    """
    model = fit_language_model(docs.where(~held_out()))
    found = predict_language(docs, model)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_scores(docs.where(held_out()), model)))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that stand earlier; those with nothing left go."""
    left = drop_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of near copies: the one with the smallest doc_id, where null counts as the smallest.

    Every row is judged by its own text, so rows that have no doc_id or share one stay unless their texts are near copies.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct("doc_id", F.xxhash64("text").alias("version"), "_row")
    first = rows.select("_row", order.alias("place")).join(groups, "_row").groupBy("component_id").agg(F.min("place").alias("place"))
    return rows.join(first.select("place._row"), "_row", "left_semi").select(docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    replaced = replace_entities(docs, key="surrogates of the training corpus")
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of all documents and the sequences of 2048 tokens that they go to."""
    return pack(materialize(tokenized_pieces(docs, "word_bpe_49k.json"), "pieces"))


STAGES = [
    ("known language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
