"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents; ``queries`` applies
them with production parameters to the tables of a data folder.  Nothing
outside this package imports it.
"""
