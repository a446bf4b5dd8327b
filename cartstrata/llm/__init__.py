"""Operators that preprocess a text corpus for language model training.

All operators treat null text as an empty string and return an empty result for empty input. Unused
columns pass through unchanged, unless they share a name with an output column, in which case they
are overwritten. Nothing else in the library depends on this package.
"""
