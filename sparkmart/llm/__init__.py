"""Operators that turn a corpus of documents into training data for language models.

Each module holds one operator with a general interface over DataFrames, and one job
``(spark, data_dir) -> DataFrame`` that applies it to a whole ``documents`` table. Nothing
outside this package imports it.
"""
