"""Preparation of training text on Spark: deduplication, filtering, tokens, shards and chat data.

Each module holds one operator over DataFrames and a job of ``(spark, folder)``
that applies it to the whole ``documents`` (or ``conversations``) table of a
folder.  Nothing else in the library imports this subpackage.
"""
