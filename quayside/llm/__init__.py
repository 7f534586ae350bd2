"""Operators that turn raw text tables into training data: filter, de-duplicate, tokenize, pack, format.

Each module holds one operator with its own general interface (DataFrame in, DataFrame
out) and a thin report function ``(spark, folder)`` that applies it to a whole table.
Common rules: NULL text counts as the empty text unless a docstring says otherwise,
rows with a repeated or NULL ``doc_id`` are ordinary rows, and extra input columns are
ignored, whatever their names.
"""
