"""Preparing documents and embeddings for language-model training.

Each module holds one operator with a general interface on DataFrames, and a
function taking ``(spark, tables_folder)`` that applies it to the whole table.
"""
