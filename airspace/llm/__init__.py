"""Preparation of text corpora for training language models, as Spark DataFrame operators.

Each module holds one operator with its own general interface; ``queries`` applies them to the
corpus tables and returns one checkable row per document.
"""
