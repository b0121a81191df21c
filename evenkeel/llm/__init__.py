"""Operators that turn raw text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
an operator returns one output row per input row, including duplicates. Its result columns
overwrite input columns with the same name, and all other columns are preserved.
"""
