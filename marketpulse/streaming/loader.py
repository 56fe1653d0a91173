"""Loader: publish raw log lines, unchanged, as keyless records of one topic per feed.

The load is a Structured Streaming query over the log table with a
checkpoint.  Each micro-batch is ordered by offset within its topic and
written by ``foreachBatch``.  With Kafka servers the records (``topic``,
``value`` bytes, no key) go to Kafka, which delivers at least once.
Without, they go to a folder under ``batch=<id>/topic=<feed>``; a batch
replayed after a failure overwrites its own folder, so a restarted load
publishes no line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import scratch_path
from ..sources.tables import table_path
from .io import stream_files


def topic_records(lines: DataFrame) -> DataFrame:
    """``topic, value`` records: topic = the feed, value = the line's UTF-8 bytes, in offset order per topic."""
    ordered = lines.repartition("source").sortWithinPartitions("source", "offset")
    return ordered.select(F.col("source").alias("topic"), F.encode(F.col("line"), "UTF-8").alias("value"))


def publish_lines(spark: SparkSession, source: str, checkpoint: str, sink: str | None = None,
                  servers: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the load of a Parquet log table (``offset, source, line``) into topics."""
    schema = spark.read.parquet(source).schema
    lines = stream_files(spark, source, schema).select("offset", "source", "line")

    def publish(batch: DataFrame, batch_id: int) -> None:
        records = topic_records(batch)
        if servers:
            records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        else:
            records.write.mode("overwrite").partitionBy("topic").parquet(f"{sink}/batch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_records(spark: SparkSession, sink: str) -> DataFrame:
    """Records of a folder sink as ``topic, value`` text."""
    return spark.read.parquet(sink).select("topic", F.decode(F.col("value"), "UTF-8").alias("value"))


def load_log_topic(spark: SparkSession, data_dir: str, sink: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """Run the loader over ``log_lines`` to completion and return the records as read back."""
    run = scratch_path(spark, "log-topics")
    sink = sink or f"{run}/records"
    checkpoint = checkpoint or f"{run}/checkpoint"
    publish_lines(spark, table_path(data_dir, "log_lines"), checkpoint, sink).awaitTermination()
    return read_records(spark, sink)
