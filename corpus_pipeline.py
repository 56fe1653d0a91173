"""From raw documents to packed training windows, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm import benchmark_leaks, line_dedup, near_duplicates, packing, quality_rules
from marketpulse.llm.blocks import read_table
from marketpulse.session import scratch_path

LEAST_KEPT, FULL_LENGTH = 0.2, "__full_length"

def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.drop_poor_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them.

    A document that keeps less than a fifth of its text repeated others nearly whole; what is left
    of it can no longer be told to be a copy, so it goes.
    """
    kept = line_dedup.drop_common_lines(docs.withColumn(FULL_LENGTH, F.length("text")))
    shortened = (F.col("n_dropped") > 0) & (F.length(F.trim("text")) < F.lit(LEAST_KEPT) * F.col(FULL_LENGTH))
    return kept.where(~F.coalesce(shortened, F.lit(False))).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat items of the ``benchmark`` table."""
    return benchmark_leaks.drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into windows of 2,048 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [("quality rules", quality), ("line dedup", lines), ("near duplicates", near_copies),
          ("decontamination", decontaminate), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written to the shared folder and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
