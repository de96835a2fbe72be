"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents (or embeddings) as a
function from DataFrame to DataFrame; ``jobs`` applies them to the tables of a
data folder. Nothing outside this subpackage depends on it.
"""
