"""Operators that prepare text corpora, chat logs and embeddings for training language models.

Each module implements one DataFrame operator, and ``jobs`` contains the ``(spark, data_dir)`` entry points.
Nothing else in the library depends on this package.
"""
