"""Prepare a text corpus for language model training: filter, deduplicate, tokenize, shard.

Each module implements one DataFrame operator, and `jobs` applies them to a directory of input
tables. Nothing else in the library imports this package.
"""
