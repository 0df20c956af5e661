"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``, which is read
in full regardless of length. Other columns are ignored or passed through, regardless of their names.
Nothing else in the library depends on this package.
"""
