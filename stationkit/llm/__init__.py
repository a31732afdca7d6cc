"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents or pages;
``queries`` holds the ready-made jobs over a folder of stored tables.
Nothing else in the library imports this subpackage.
"""
