"""Operators that turn a table of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``. Nothing else in the library imports this subpackage.
"""
