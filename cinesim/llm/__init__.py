"""Operators that prepare text for language-model training.

Each module holds one operator as a function of DataFrames, and one job of
``(spark, folder)`` that applies it to the whole table it is meant for.  No
other part of the library imports this package.
"""
