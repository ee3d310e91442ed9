"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Operators that add columns preserve all input rows and all
other columns, and overwrite any existing column with the same name.
"""
