"""Operators that prepare a document corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Both are nullable, and duplicate IDs and
rows are allowed. Additional columns may have any name, as operators isolate them from their internal columns.
"""
