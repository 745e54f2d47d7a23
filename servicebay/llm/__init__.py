"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``, ``lang``,
``source``, ...) or of chat turns; ``queries`` binds them to the tables of a data folder.
Nothing outside this subpackage imports it.
"""
