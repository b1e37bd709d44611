"""Operators that turn a text corpus into training data. The rest of the library does not depend on this package."""
