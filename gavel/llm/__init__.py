"""Prepare text for training language models: filter, deduplicate, score, tokenize and archive.

Operators take documents as a DataFrame with a long ``doc_id`` and a string ``text``. Nothing else
in the library depends on this package.
"""
