"""Operators for preparing text corpora: filtering, deduplication, scoring, tokenising
and packing documents, and exact vector search.

Each module holds one operator as plain functions over DataFrames, and beside it the
job of signature ``(spark, folder)`` that applies it to a whole table of the folder.
"""
