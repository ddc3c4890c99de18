"""feedmart: feed ingestion, validation and a daily orders mart as Spark DataFrame jobs.

Every operator is a plain function from DataFrames (and a few parameters) to a
DataFrame, so jobs compose with ``DataFrame.transform`` and leave planning to
Catalyst and adaptive query execution.
"""

__all__ = ["session"]
