"""Operators that turn raw web text into training data for language models.

Each module holds one operator with its own general interface, and below it the
query that applies it to a whole table of a folder.
"""
