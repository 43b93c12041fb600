"""loadstar: warehouse ingestion and stream windowing on Spark.

The library loads snapshots and cursor-based increments from operational tables
into date-partitioned warehouse tables, maintains those partitions, decodes JSON
log records, and computes time, session, count and trigger windows with
watermarks and late-data handling on batch and streaming DataFrames.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
