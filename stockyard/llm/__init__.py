"""Operators that prepare text for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to the ``documents``, ``labels`` and ``benchmark`` tables of a data folder.
Operators read only the columns they name, so extra columns in the input never
clash with their own.
"""
