"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package.
"""
