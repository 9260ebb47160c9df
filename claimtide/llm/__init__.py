"""Operators that turn a web crawl into training text for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
reads only the specified columns, so other columns cannot collide with its own; treats null text as
empty; produces one output row per input row; and returns an empty result for empty input.
"""
