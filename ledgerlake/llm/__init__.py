"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, an operator returns all input rows with its output columns appended.
An input column with the same name (case-insensitive) is replaced; others pass through unchanged.
"""
