"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames, and one query function of
``(spark, warehouse)`` that applies it to a whole table of the warehouse.
"""
