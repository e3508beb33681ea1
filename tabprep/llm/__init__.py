"""Operators for preparing language-model training text, and their jobs over stored tables."""
