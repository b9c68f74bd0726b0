"""Operators that prepare a text corpus for training language models.

Each module holds one operator as a function from DataFrames to DataFrames; `queries` applies them to whole
tables. No other part of the library imports this package.
"""
