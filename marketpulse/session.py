"""Session construction and the shared scratch folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "marketpulse", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    the setting gets a fresh private folder, so unit runs work unconfigured;
    on a cluster an unset value is an error rather than a machine-local path.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="marketpulse-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run."""
    base = checkpoint_root(spark)
    path = os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` is ``value`` for queries that are built and run inside."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries built and run inside give back the disk of their shuffles when they end, not when the driver next collects garbage."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def staged(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, for results that are used twice.

    Parquet looks at the size of a page after 100 rows only, and a page is decompressed in one
    piece outside the heap.  With ``large_rows``, of a megabyte or so each, it looks after every row.
    """
    spark = df.sparkSession
    path = f"{scratch_path(spark, name)}/rows"
    checks = {f"parquet.{part}.size.row.check.min": "1" for part in ("page", "block")} if large_rows else {}
    with brief_shuffles(spark):
        df.write.options(**checks).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
