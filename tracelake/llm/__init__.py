"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames, accepts tables of any size, and
states in its docstring what it does with missing, empty and repeated rows.
"""
