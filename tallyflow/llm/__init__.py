"""Operators that prepare a document corpus for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents
otherwise, null text is treated as an empty string, empty input produces empty output, and extra
columns are either ignored or passed through. An input column with the same name as an output
column is overwritten.
"""
