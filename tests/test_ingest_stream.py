"""Streaming ingestion against the batch jobs, from tables and from text logs."""

import datetime as dt

from pyspark.sql import functions as F

from marketpulse.plans import ingest, security
from marketpulse.sources.lines import ingest_feed, read_lines
from marketpulse.sources.tables import read_table
from marketpulse.streaming.detectors import address_bursts_stream
from marketpulse.streaming.ingest import feed_rows, ingest_query, replay_quarantine
from marketpulse.streaming.io import read_parquet_stream, topic_rows
from marketpulse.streaming.order_status import use_rocksdb
from marketpulse.streaming.outputs import read_output, write_outputs
from tests.conftest import normalized_rows

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def test_lines_land_in_one_output_each(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "log_lines")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    lines.repartition(3).write.parquet(source)
    stream = read_parquet_stream(spark, source, lines.schema, max_files=1)
    ingest_query(stream, out, str(tmp_path / "c"), available_now=True).awaitTermination()
    assert normalized_rows(read_output(spark, out, "order").collect()) == \
        normalized_rows(ingest.ingest_order_lines(spark, odd_dir).collect())
    held = ingest.ingest_quarantine(spark, odd_dir).where("origin = 'log_lines'")
    assert normalized_rows(read_output(spark, out, "quarantine").collect()) == normalized_rows(held.collect())

    recovered = ingest.quarantine_replay(spark, odd_dir).where("recovered")
    added = replay_quarantine(spark, out)
    assert sum(added.values()) == recovered.count() > 0
    assert sum(replay_quarantine(spark, out).values()) == 0
    total = sum(feed_rows(spark, out, f).count() for f in added)
    assert total == lines.count() - held.count() + recovered.count()


def test_a_batch_run_twice_leaves_every_output_unchanged(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.range(10)
    for batch in (0, 1, 1):
        write_outputs(out, batch, {"even": rows.where("id % 2 = 0"), "odd": rows.where("id % 2 = 1")})
    assert read_output(spark, out, "even").count() == read_output(spark, out, "odd").count() == 10
    # A batch that stopped between its outputs is not seen in either of them.
    rows.write.parquet(f"{out}/even/batch=2")
    assert read_output(spark, out, "even").count() == 10


def test_positions_of_text_and_topic_lines(spark, tmp_path):
    for i in range(2):
        (tmp_path / f"{i}.log").write_text("1,2,3,pv,1709511227\nbad\n4,5,6,buy,1709511228\n")
    good, bad = ingest_feed(read_lines(spark, str(tmp_path)), "behavior", source_col=None, line_col="value")
    assert good.count() == good.select("offset").distinct().count() == 4 and bad.count() == 2
    ingest_query(read_lines(spark, str(tmp_path), stream=True), str(tmp_path / "out"), str(tmp_path / "c"), "behavior",
                 available_now=True).awaitTermination()
    assert read_output(spark, str(tmp_path / "out"), "behavior").select("offset").distinct().count() == 4
    records = spark.createDataFrame([(p, o, b"x") for p in range(3) for o in range(4)], "partition int, offset long, value binary")
    rows = topic_rows(records)
    assert rows.select("offset").distinct().count() == 12
    assert [r.offset for r in rows.where("partition = 1").collect()] == sorted(r.offset for r in rows.where("partition = 1").collect())


def test_address_bursts_of_a_stream(spark, sf_small, tmp_path):
    use_rocksdb(spark)
    logins = read_table(spark, sf_small, "gateway_logins").orderBy("ts").limit(400)
    logins = spark.createDataFrame(logins.collect(), logins.schema)
    source = str(tmp_path / "in")
    logins.coalesce(1).write.parquet(source)
    # A made-up login far in the future closes every burst.
    last = spark.createDataFrame([(1 << 40, 1, "192.0.2.1", "fail", T0.replace(year=2030))], logins.schema)
    last.coalesce(1).write.mode("append").parquet(source)
    stream = read_parquet_stream(spark, source, logins.schema, max_files=1)
    q = (address_bursts_stream(stream).writeStream.option("checkpointLocation", str(tmp_path / "c"))
         .trigger(availableNow=True).format("parquet").option("path", str(tmp_path / "out")).start())
    q.awaitTermination()
    expected = security.address_bursts(logins).select("ip", "first_fail_ts", "last_fail_ts", "fail_count", "users")
    assert normalized_rows(spark.read.parquet(str(tmp_path / "out")).collect()) == normalized_rows(expected.collect())
    assert expected.where(F.col("users") > 1).count() > 0
