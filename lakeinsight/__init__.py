"""Lakehouse analytics and retrieval-augmented answering as Spark DataFrame jobs.

Every operator is a function from DataFrames (and plain parameters) to a
DataFrame, so Catalyst can plan whole jobs: filters and column pruning reach
the Parquet scans, aggregations combine map-side before they shuffle, and the
Python paths (text splitting, model calls) run as Arrow-batched map operators.
"""

__version__ = "0.1.0"
