"""Access to the Parquet tables a job reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The event tables of a shop's raw logs, by name.
EVENT_TABLES = (
    "user_behavior", "access_log", "market_events", "ad_clicks", "login_events",
    "order_events", "receipts", "user_binlog", "trade_binlog", "log_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan.

    Jobs never rely on file row order: arrival order is always an explicit column.
    """
    return spark.read.parquet(table_path(data_dir, name))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table or stream to SQL under ``name``; returns ``df`` for chaining."""
    df.createOrReplaceTempView(name)
    return df
