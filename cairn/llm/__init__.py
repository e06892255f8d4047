"""Operators for preparing language-model training text.

Each module holds one operator: DataFrames in, a DataFrame out.  ``jobs``
holds ready-made runs of every operator over a folder of tables.  Nothing in
the rest of the library imports this subpackage.
"""
