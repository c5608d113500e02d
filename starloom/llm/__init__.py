"""Operators that prepare text corpora for training language models.

Each module holds one operator on a DataFrame of documents; ``runs`` applies them to
stored tables. Nothing outside this package imports it.
"""
