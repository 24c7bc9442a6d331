"""Operators that turn a table of documents into training data for language models.

Operators take and return DataFrames. ``queries`` applies each one to the ``documents`` and ``embeddings``
tables, and ``corpus_pipeline.py`` in the repository root chains five of them.
"""
