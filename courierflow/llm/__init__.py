"""Operators and jobs that prepare text for training language models.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to the tables of a data folder.  Nothing else in the package depends on
this subpackage.
"""
