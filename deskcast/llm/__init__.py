"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library imports this package, so it can be left out of an installation.
"""
