"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Each operator selects only the columns it
needs, so extra input columns never collide with its internal ones.
"""
