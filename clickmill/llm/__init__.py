"""Prepare a text corpus for language model training: filtering, deduplication, search, mixing and packing.

A *documents* table has an integer `doc_id` column and a string `text` column. Operators that return its rows pass
all other columns through, overwriting any that share a name with a column they add.
"""
