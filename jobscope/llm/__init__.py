"""Operators that prepare text corpora for language-model training.

Each module holds one operator.  Operators take DataFrames and column names;
``jobs`` applies them to a folder of tables.  A null text counts as an empty
one unless a module says otherwise.
"""
