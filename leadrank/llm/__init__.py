"""Operators that turn a text corpus into training data: filter, deduplicate, search and pack.

Nothing else in the library imports this subpackage.
"""
