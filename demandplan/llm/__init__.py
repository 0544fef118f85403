"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents or web pages;
``queries`` applies them to the tables of a data folder. Nothing outside this
subpackage imports it.
"""
