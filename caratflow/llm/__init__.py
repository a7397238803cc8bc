"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents, pages or
conversations; ``queries`` applies them to the tables of a data folder.
"""
