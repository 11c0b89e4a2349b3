"""Operators that turn a text corpus into training data: filtering, deduplication, mixing and tokenising.

They take a DataFrame with an integer ID column and a text column, named by ``id_col`` and ``text_col``.
Reports have fixed column names, with the ID in ``doc_id``; filters preserve the input columns.
Other columns are never read, regardless of their names. Empty input produces an empty result.
"""
