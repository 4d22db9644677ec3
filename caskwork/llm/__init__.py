"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- "Earlier" means a smaller ``doc_id``. Null IDs sort last.
- Reports return one row per input row, including duplicates. Empty input produces empty output.
- Extra columns never collide with internal column names. Reports drop them and filters preserve them.
"""
