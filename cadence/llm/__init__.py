"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents and the query that
applies it to the ``documents`` table of a folder. Operators read the id and
text columns they are told of; a NULL text counts as empty, and other columns
are ignored or passed through unchanged.
"""
