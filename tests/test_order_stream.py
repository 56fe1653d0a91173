import datetime as dt
from unittest.mock import Mock

from pyspark.sql import Row
from marketpulse.sources.tables import read_table
from marketpulse.streaming.io import read_parquet_stream
from marketpulse.streaming.order_status import OrderStatusProcessor, order_status_stream, order_status_stream_frame, use_rocksdb

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
FAR = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "seq long, order_id long, event_type string, tx_id string, ts timestamp"


def test_events_after_the_result_change_nothing(spark, tmp_path):
    use_rocksdb(spark)
    # A made-up order whose payment is sent again in a later file.
    files = [[(1, 1, "create", "", 0), (2, 1, "pay", "a", 100)], [(3, 1, "pay", "a", 100)], [(4, 2, "create", "", 5000)],
             [(5, 3, "create", "", 6000)]]
    src = str(tmp_path / "in")
    for rows in files:
        ev = spark.createDataFrame([(s, o, k, t, T0 + dt.timedelta(seconds=x)) for s, o, k, t, x in rows], SCHEMA)
        ev.coalesce(1).write.mode("append").parquet(src)
    stream = read_parquet_stream(spark, src, ev.schema, max_files=1)
    q = (order_status_stream_frame(stream, "1 hour").writeStream.option("checkpointLocation", str(tmp_path / "c"))
         .trigger(availableNow=True).format("parquet").option("path", str(tmp_path / "out")).start())
    q.awaitTermination()
    assert [r.status for r in spark.read.parquet(str(tmp_path / "out")).where("order_id = 1").collect()] == ["paid"]


def test_an_order_within_one_batch_touches_its_state_once():
    processor, handle = OrderStatusProcessor(), Mock()
    state = handle.getValueState.return_value
    state.get.return_value = None
    processor.init(handle)
    rows = [Row(us=9_000_000, seq=2, event_type="pay"), Row(us=5_000_000, seq=1, event_type="create")]
    out = list(processor.handleInputRows((7,), iter(rows), None))
    assert [(r.order_id, r.status, r.create_ms, r.pay_ms) for r in out] == [(7, "paid", 5000, 9000)]
    assert (state.get.call_count, state.update.call_count, handle.registerTimer.call_count) == (1, 1, 1)
    assert not handle.listTimers.called and not handle.deleteTimer.called
