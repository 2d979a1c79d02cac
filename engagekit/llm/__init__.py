"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id, text, lang,
source, n_chars``) or pages, as a function from DataFrames to a DataFrame, and
the job that applies it to a whole folder of tables.
"""
