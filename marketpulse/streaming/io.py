"""Stream sources and sinks.

* ``read_topic`` reads string values of a Kafka topic from the earliest offset, each with a unique position.
* ``read_parquet_stream`` reads new Parquet files of a folder as they appear.
* ``KeyedTable`` is a keyed table kept current by ``foreachBatch``: each
  micro-batch writes its rows under ``batch=<id>`` (overwriting that folder
  if the batch is replayed after a failure), and readers take the row of
  the latest batch per key.  Replaying a batch therefore leaves the table
  unchanged, and the table is readable at any time.  Every few batches the
  current rows are also written as a snapshot, so that a read takes one
  snapshot and the few batches after it however long the stream has run.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# More partitions than a topic has.
PARTITIONS = 1 << 16


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """``offset, partition, value`` strings of a Kafka topic; needs the Kafka connector on the classpath.

    ``offset`` counts over all partitions: the record's own offset times ``PARTITIONS`` plus its
    partition.  It is unique in the topic and rises along every partition.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return topic_rows(raw)


def topic_rows(records: DataFrame) -> DataFrame:
    """``offset, partition, value`` of Kafka records (``partition, offset, value``), as ``read_topic`` gives them."""
    position = F.col("offset") * F.lit(PARTITIONS) + F.col("partition")
    return records.select(position.alias("offset"), "partition", F.col("value").cast("string").alias("value"))


def read_parquet_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """New Parquet files of a folder as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_files(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def start(df: DataFrame, checkpoint: str, name: str | None = None, mode: str = "append",
          sink: str | None = None, fmt: str = "parquet", batch: Callable | None = None,
          available_now: bool = False, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Start a query with a checkpoint, writing files to ``sink`` or calling ``batch``."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if batch is not None:
        return writer.foreachBatch(batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.format(fmt)
    return writer.option("path", sink).start() if sink else writer.start()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any file system Spark can reach; none if it is missing."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


class KeyedTable:
    """A table of latest rows per key, written by ``foreachBatch`` and replay-safe.

    ``snapshot_every`` batches, the latest row of every key goes to ``_snapshots/<batch>``.
    """

    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 16):
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        if (batch_id + 1) % self.snapshot_every == 0:
            latest = self._latest(rows.sparkSession, batch_id + 1)
            latest.write.mode("overwrite").parquet(f"{self.path}/_snapshots/{batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        return any(n.startswith("batch=") for n in folder_names(spark, self.path))

    def folders(self, spark: SparkSession, before: int | None = None) -> tuple[int | None, list[int]]:
        """The batch of the newest finished snapshot, and the batches after it, below ``before``."""
        known = [int(n[len("batch="):]) for n in folder_names(spark, self.path) if n.startswith("batch=")]
        saved = sorted((int(n) for n in folder_names(spark, f"{self.path}/_snapshots")), reverse=True)
        start = next((b for b in saved if (before is None or b < before)
                      and "_SUCCESS" in folder_names(spark, f"{self.path}/_snapshots/{b}")), None)
        return start, sorted(b for b in known if (start is None or b > start) and (before is None or b < before))

    def _latest(self, spark: SparkSession, before: int | None) -> DataFrame:
        """``batch, *keys, _v``: per key the values of its latest batch."""
        snapshot, batches = self.folders(spark, before)
        parts = []
        if batches:
            reader = spark.read.option("basePath", self.path)
            stored = reader.parquet(*[f"{self.path}/batch={b}" for b in batches]).withColumn("batch", F.col("batch").cast("long"))
            values = [c for c in stored.columns if c not in (*self.keys, "batch")]
            parts.append(stored.select("batch", *self.keys, F.struct(*values).alias("_v")))
        if snapshot is not None:
            parts.append(spark.read.parquet(f"{self.path}/_snapshots/{snapshot}"))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.groupBy(*self.keys).agg(F.max("batch").alias("batch"), F.max_by("_v", "batch").alias("_v"))

    def read(self, spark: SparkSession, before: int | None = None, schema: str | None = None) -> DataFrame:
        """The current table: for each key, the row from its latest batch (optionally before a batch id).

        With ``schema``, a table that has no batch yet reads as empty.
        """
        if schema is not None and self.folders(spark, before) == (None, []):
            return spark.createDataFrame([], schema)
        latest = self._latest(spark, before)
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in latest.schema["_v"].dataType.names])


def write_console(df: DataFrame, label: str, checkpoint: str, mode: str = "append",
                  available_now: bool = False) -> StreamingQuery:
    """Print a stream's rows to the console, labelled with the query name."""
    return start(df, checkpoint, name=label, mode=mode, fmt="console", available_now=available_now)
