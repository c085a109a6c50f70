"""LLM training data preparation: filter, deduplicate, redact, encode and pack.

Nothing else in the library depends on this package. Unless documented otherwise, operators return
one row per input row, including duplicates, with all input columns plus their own output columns.
An input column with the same name as an output column is overwritten.
"""
