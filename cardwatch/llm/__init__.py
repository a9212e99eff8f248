"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and keeps the input rows in one
struct column named ``row``, so columns of the input can never clash with
the columns an operator adds.  ``queries`` applies each operator to its
table with production settings.
"""
