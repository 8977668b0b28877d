"""Preparation of text corpora for training language models: quality rules, deduplication, mixing, tokens.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions; ``jobs`` applies them to the
``documents`` table of a folder. Nothing else in the library depends on this subpackage.
"""
