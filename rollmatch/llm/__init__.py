"""Operators that prepare a text corpus for language model training.

They read the ``doc_id`` and ``text`` columns (or their equivalents for vectors and web pages).
Operators that add columns overwrite existing columns of the same name and pass all others
through. Nothing else in the library depends on this package.
"""
