"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns and ignore all others,
regardless of name. Null text is treated as empty, and text is never truncated. Every input row produces
its own result, including duplicates and rows with a null ID. Empty input produces empty output.
"""
