"""Operators that turn a text corpus into training data for language models.

Operators accept any DataFrame of documents. Unless documented otherwise, they preserve all input rows and columns
and append their output columns, replacing input columns with the same names. Duplicate rows are preserved, and
empty input produces an empty result with the same output schema. Texts are never truncated.

No other part of the library imports this package.
"""
