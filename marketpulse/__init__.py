"""marketpulse: e-commerce event analytics on Apache Spark.

Batch jobs take a folder of Parquet tables and return DataFrames; streaming
jobs run the same analyses on Structured Streaming with checkpoints.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
