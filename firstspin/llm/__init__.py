"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and pack.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column. They select
only the columns they need, so extra columns never cause name collisions. Null text is treated as
empty. Nothing else in the library depends on this subpackage.
"""
