"""Operators that turn a table of raw documents into training data for language models.

Documents have an integer `doc_id` and a `text` column. Each operator reads only the columns it
needs and returns a new DataFrame, so extra columns can have any name. Null text is treated as
empty, text is never truncated on read, and empty input produces empty output.
"""
