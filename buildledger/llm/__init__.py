"""Operators that prepare text for model training: filtering, near-duplicates, formatting, packing, search.

Each module holds one operator with its own interface; ``jobs`` applies them to a folder of tables.
"""
