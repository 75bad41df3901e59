"""Operators that turn a text corpus into training data. Nothing else in the library imports them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator documents how it handles nulls,
duplicate rows and extra columns. All operators read texts without truncation and return no rows for empty input.
"""
