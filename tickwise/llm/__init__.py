"""Operators for preparing language-model training text: deduplication, mixing, filtering, search and encoding.

Every operator takes DataFrames and returns a DataFrame. ``queries`` holds ready-made
jobs over the stored tables. Nothing else in the library imports this package.
"""
