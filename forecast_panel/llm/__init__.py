"""Preparation of text corpora for language-model training.

Every module holds one operation on a table of documents (or pages or vectors);
``queries`` applies each of them to the tables of a data folder.
"""
