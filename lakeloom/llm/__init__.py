"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents (or web pages) and the
query that applies it to the stored tables. Nothing outside this package
imports it.
"""
