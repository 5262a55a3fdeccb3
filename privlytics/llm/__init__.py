"""Operators that prepare text corpora and embeddings for model training.

Nothing outside this package imports it.  Each module holds one operator over
DataFrames; :mod:`privlytics.llm.queries` applies them to stored tables.
"""
