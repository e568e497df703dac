"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Reporting operators
return only their documented columns, so other input columns cannot cause name collisions. Operators that
filter or rewrite documents preserve the input columns, regardless of their names.
"""
