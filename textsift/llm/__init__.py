"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function of DataFrames with its own general
interface, and beside it the thin job that applies it to the ``documents`` or
``pages`` tables of a folder.
"""
