from pyspark.sql import functions as F

from marketpulse.sources.tables import read_table
from marketpulse.streaming.loader import load_log_topic, publish_lines, read_records
from tests.conftest import normalized_rows


def test_records_equal_lines(spark, odd_dir):
    got = load_log_topic(spark, odd_dir)
    expected = read_table(spark, odd_dir, "log_lines").select(F.col("source").alias("topic"), F.col("line").alias("value"))
    assert normalized_rows(got.collect()) == normalized_rows(expected.collect())


def test_restarted_load_publishes_nothing_twice(spark, sf_small, tmp_path):
    src = str(tmp_path / "src")
    lines = read_table(spark, sf_small, "log_lines")
    lines.where("offset % 2 = 0").coalesce(1).write.parquet(src)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    publish_lines(spark, src, ckpt, sink).awaitTermination()
    lines.where("offset % 2 = 1").coalesce(1).write.mode("append").parquet(src)
    publish_lines(spark, src, ckpt, sink).awaitTermination()
    publish_lines(spark, src, ckpt, sink).awaitTermination()
    got = read_records(spark, sink)
    assert got.count() == lines.count()
    assert normalized_rows(got.collect()) == normalized_rows(
        lines.select(F.col("source").alias("topic"), F.col("line").alias("value")).collect())
