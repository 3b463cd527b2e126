"""Operators that preprocess text corpora for language model training.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- Null text is treated as an empty string, and texts are always processed in full.
- A word is a maximal run of characters other than ASCII whitespace.
- Duplicate rows are preserved, and each gets the same result.
- An empty input produces an empty result with the usual schema.
- An output column overwrites an input column of the same name; other columns have no effect.
"""
