"""Preparing text corpora for training: filtering, deduplication, scoring, mixing, tokenizing and sharding.

Documents are rows with an integer `doc_id` and a `text` column. Operators that return documents preserve their other
columns, unless an added column overwrites one of the same name. Empty input produces empty output.
"""
