"""Operators that prepare web text as language-model training data."""
