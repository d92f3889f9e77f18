"""Operators that turn a large document corpus into training data."""
