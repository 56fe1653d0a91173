"""Several outputs of one micro-batch, published together.

Each output is a folder of its own under a common root, with the rows of a batch in
``<name>/batch=<id>``.  After the last one is written, an empty file ``_commits/<id>``
declares the batch complete, and readers pass over batches without it.  A batch that runs
again after a failure overwrites its own folders, so no output loses or repeats a row and
none shows a batch that another lacks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .io import folder_names


def write_outputs(folder: str, batch_id: int, outputs: Mapping[str, DataFrame]) -> None:
    """Write every named frame of a batch, then its commit record."""
    for name, rows in outputs.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")
        spark = rows.sparkSession
    record = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_commits/{batch_id}")
    record.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(record, True).close()


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of one output over all complete batches, without the batch number."""
    batches = sorted(int(n) for n in folder_names(spark, f"{folder}/_commits") if n.isdigit())
    return spark.read.parquet(*[f"{folder}/{name}/batch={b}" for b in batches])
