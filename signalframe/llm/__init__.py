"""Operators that convert web pages and raw documents into training data for language models.

No other part of the library imports this subpackage. Unless documented otherwise, each operator returns
one output row per input row, including duplicates, and empty output for empty input. Other columns are
passed through, except that an output column overwrites an input column of the same name.
"""
