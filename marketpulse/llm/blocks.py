"""Shared plumbing: bounded document blocks, temporary column names and lineage cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.session import brief_shuffles, checkpoint_root

#: ASCII white space, the only characters that separate words here.
WHITESPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, _UPPER, _UPPER.lower())


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint()  # a new frame, as the setting holds for frames made after it


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_count(docs: DataFrame, text: str, block_bytes: int) -> int:
    """Blocks needed to keep each near ``block_bytes`` of text, and at least one per shuffle partition."""
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return max(shuffle_partitions(docs.sparkSession), -(-size // block_bytes))


def block_of(doc_id: str, blocks: int) -> Column:
    """The block of a document: spread evenly, and the same whenever the row is read again."""
    return F.pmod(F.xxhash64(F.col(doc_id)), F.lit(blocks)).cast("int")


def row_key(id_col: str, text_col: str) -> Column:
    """A string that names a row by its id and text, also where the id is null or repeated."""
    return F.concat_ws(":", F.col(id_col), F.xxhash64(F.col(id_col), F.col(text_col)))


def without(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is not in the one column of ``keys``."""
    gone = keys.toDF("gone_key").distinct()
    return docs.join(gone, row_key(id_col, text_col) == F.col("gone_key"), "left_anti")
