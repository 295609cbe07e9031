"""Operators that prepare text for training language models.

Each module holds one operator as functions over DataFrames.  ``jobs`` applies
them to the tables of a corpus folder.  Nothing else in the package imports this
subpackage.
"""
