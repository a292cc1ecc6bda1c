"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII whitespace:
the space and the control characters from tab to carriage return. Null text is treated as an empty string.
"""
