"""Batch transformations that take DataFrames and return a DataFrame.

Most are lazy and only build a query plan. Those that iterate or reuse an expensive intermediate result
materialize it in a working directory, so calling them triggers Spark jobs.
"""
