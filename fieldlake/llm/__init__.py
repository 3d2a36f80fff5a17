"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or pages, or
vectors); ``queries`` applies them to the tables of a folder. Nothing else in
the library depends on this package.
"""
