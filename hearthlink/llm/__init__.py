"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library imports this
subpackage.
"""
