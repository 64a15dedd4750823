"""Operators that prepare large text collections for language-model training.

Each module is one operator with a DataFrame interface. Text columns may hold
nulls, empty strings and very long texts; every operator states in its
docstring what it returns for them.
"""
