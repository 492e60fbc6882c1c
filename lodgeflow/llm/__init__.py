"""Operators for preparing text collections as training data.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies each
one to a folder of tables. Nothing else in the library depends on this
subpackage.
"""
