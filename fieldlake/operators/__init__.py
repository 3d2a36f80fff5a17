"""Reusable ``DataFrame -> DataFrame`` operators.

Operators take column names as arguments and know nothing about the five
input schemas; the pipelines in ``fieldlake.plans`` compose them.
"""
