"""Operators that turn web text into training data. Nothing else in the library depends on them."""
