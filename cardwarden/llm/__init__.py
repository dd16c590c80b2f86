"""Operators that prepare text, page and vector tables for training language models.

Each module holds one operator with its own interface (DataFrame in, DataFrame
out) and a thin query over the named tables.  Nothing else in the library
imports this subpackage.
"""
