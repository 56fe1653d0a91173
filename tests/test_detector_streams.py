import datetime as dt

from marketpulse.plans import security
from marketpulse.sources.tables import read_table
from marketpulse.streaming.detectors import consecutive_fails_stream, fail_bursts_stream, repeated_fails_stream
from marketpulse.streaming.io import read_parquet_stream
from marketpulse.streaming.order_status import use_rocksdb
from tests.conftest import normalized_rows

FAR = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def _run(frame, out, ckpt):
    q = (frame.writeStream.option("checkpointLocation", ckpt).trigger(availableNow=True)
         .format("parquet").option("path", out).start())
    q.awaitTermination()


def test_detector_streams_equal_batch(spark, sf_small, tmp_path):
    use_rocksdb(spark)
    logins = read_table(spark, sf_small, "login_events")
    src = str(tmp_path / "in")
    # Event-time order in two files, then a made-up far-future event that closes everything.
    cut = logins.approxQuantile("seq", [0.5], 0.0)[0]
    logins.orderBy("ts").where(f"seq < {cut}").coalesce(1).write.parquet(src)
    logins.where(f"seq >= {cut}").coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame([(10**15, 1, "10.0.0.1", "success", FAR)], logins.schema).write.mode("append").parquet(src)

    def stream():
        return read_parquet_stream(spark, src, logins.schema, max_files=1)

    _run(repeated_fails_stream(stream()), str(tmp_path / "r"), str(tmp_path / "c1"))
    got = spark.read.parquet(str(tmp_path / "r"))
    assert normalized_rows(got.collect()) == normalized_rows(security.repeated_fails(logins).collect())

    _run(consecutive_fails_stream(stream(), delay="30 days"), str(tmp_path / "k"), str(tmp_path / "c2"))
    got = spark.read.parquet(str(tmp_path / "k"))
    assert normalized_rows(got.collect()) == normalized_rows(security.consecutive_fails(logins).collect())

    _run(fail_bursts_stream(stream(), delay="30 days"), str(tmp_path / "b"), str(tmp_path / "c3"))
    got = spark.read.parquet(str(tmp_path / "b"))
    assert normalized_rows(got.collect()) == normalized_rows(security.fail_bursts(logins).collect())


def test_click_cap_stream_equals_batch(spark, odd_dir, tmp_path):
    from marketpulse.plans import marketing
    from marketpulse.streaming.click_cap import click_cap_query
    use_rocksdb(spark)
    clicks = read_table(spark, odd_dir, "ad_clicks")
    src = str(tmp_path / "in")
    clicks.coalesce(1).write.parquet(src)
    # A made-up click far in the future closes every day.
    spark.createDataFrame([(10**15, 1, 1, "p", "c", FAR)], clicks.schema).write.mode("append").parquet(src)
    stream = read_parquet_stream(spark, src, clicks.schema, max_files=1)
    click_cap_query(stream, str(tmp_path / "out"), str(tmp_path / "c"), available_now=True).awaitTermination()
    out = spark.read.parquet(str(tmp_path / "out")).where("seq != 1000000000000000")
    passed = out.where("status = 'pass'").select("seq", "user_id", "ad_id", "province", "city", "ts", "day")
    assert normalized_rows(passed.collect()) == normalized_rows(marketing.cap_clicks(clicks).select(
        "seq", "user_id", "ad_id", "province", "city", "ts", "day").collect())
    warned = out.where("status = 'blacklist'").select("user_id", "ad_id", "day", "ts", "seq", "msg")
    assert normalized_rows(warned.collect()) == normalized_rows(marketing.blacklist_warnings(clicks).collect())
