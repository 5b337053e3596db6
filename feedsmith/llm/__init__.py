"""Operators for preparing text corpora for language-model training.

Each module is one operator: a function over DataFrames, with its parameters
and its behaviour on null, empty, repeated and very long input stated in the
docstring. Nothing outside this subpackage imports it.
"""
