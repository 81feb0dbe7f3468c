"""Operators that turn a raw text corpus into training data for language models.

A documents table has at least `doc_id` (an integer) and `text`. Both are nullable, and duplicate
ids and rows are allowed; each operator documents how it handles them. Operators that evaluate or
rewrite rows preserve all other columns, but an output column overwrites an input of the same name.

Nothing else in the library imports this package.
"""
