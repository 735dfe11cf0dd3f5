"""Operators that turn collected documents into training data for language models.

Nothing else in the library imports this package. ``jobs`` applies each operator to a directory of tables.
"""
