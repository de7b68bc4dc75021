"""Operators that prepare a text corpus for training language models.

Spark handles all partitioning and shuffling. Steps that need Python run on Arrow batches or on
shards of bounded size. Nothing else in the library depends on this package.
"""
