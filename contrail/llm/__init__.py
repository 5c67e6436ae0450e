"""Operators that prepare text corpora for training language models.

Documents, web pages and conversations come in as DataFrames and leave as
DataFrames. Work per text runs in Arrow batches inside Spark tasks; grouping,
joining and counting is left to Spark.
"""
