"""Operators that prepare training text: filtering, deduplication, labelling, mixing, encoding.

Every operator is a function over DataFrames; `queries` applies each one to the
tables of a corpus folder. Nothing outside this subpackage imports it.
"""
