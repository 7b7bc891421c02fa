"""Preparation of text corpora for language-model training.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to a folder of tables.  Documents are rows of ``doc_id, text,
lang, source, n_chars``; nothing here needs the retail part of the library
beyond its session helpers.
"""
