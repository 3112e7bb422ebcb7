"""Operators that prepare text corpora for training language models.

Each module holds one operator on a DataFrame of documents (``doc_id``, ``text``) or of
vectors. ``queries`` applies them to the tables of a folder.
"""
