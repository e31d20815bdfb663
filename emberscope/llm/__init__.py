"""Operators that turn a raw text corpus into training data.

Each operator takes DataFrames and returns a DataFrame. Documents are rows with an integer
``doc_id`` and a ``text``; no other column is read, so extra columns may have any name. The rest
of the library does not depend on this subpackage.
"""
