"""Streaming four-way order status with per-order state and event-time timers.

Per order the processor keeps the creation time and, for a payment seen
before its creation, the payment time.  Events of a micro-batch are handled
in (ts, seq) order:

* create, already paid: ``paid``.
* create, not seen before: remember it and set a timer at the deadline
  (a second create keeps the first deadline).
* pay, created: ``paid`` before the deadline, else ``paid_late``.
* pay, not created: remember it and set a timer at the payment's own time.
* timer: ``no_create`` for a remembered payment, ``timeout`` for a creation.

An order has one result.  It is remembered for ``keep_ms`` of event time, so that
re-sent or later events of a settled order are passed over in whichever batch they
come.  Timers fire when the watermark passes them, so outcomes are reported as the
stream advances.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ..plans.orders import CREATE, MSG, PAY
from ..session import scratch_path
from ..sources.tables import read_table, table_path
from .io import stream_files

OUTPUT = "order_id long, status string, create_ms long, pay_ms long"
STATE = StructType([StructField("create_ms", LongType()), StructField("pay_ms", LongType()),
                    StructField("settled", BooleanType())])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OrderStatusProcessor(StatefulProcessor):
    """The transition table above, one order per key."""

    def __init__(self, timeout_ms: int = 900_000, keep_ms: int = 7 * 86_400_000):
        self.timeout_ms = timeout_ms
        self.keep_ms = keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("order", STATE)

    def _settle(self, at_ms: int):
        self.state.update((None, None, True))
        self.handle.registerTimer(at_ms + self.keep_ms)

    def _timer(self, create_ms: int | None, pay_ms: int | None) -> int | None:
        """The one timer of an order without a result."""
        return pay_ms if create_ms is None else create_ms + self.timeout_ms

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        create_ms, pay_ms, settled = self.state.get() or (None, None, False)
        if settled:
            return
        timer = self._timer(create_ms, pay_ms)
        status = None
        for us, _, kind in sorted((r.us, r.seq, r.event_type) for r in rows):
            ms = us // 1000
            if kind == CREATE:
                if pay_ms is not None:
                    create_ms, status = ms, "paid"
                elif create_ms is None:
                    create_ms = ms
            elif create_ms is not None:
                pay_ms, status = ms, "paid" if ms < create_ms + self.timeout_ms else "paid_late"
            elif pay_ms is None:
                pay_ms = ms
            if status:
                break
        if status:
            if timer is not None:
                self.handle.deleteTimer(timer)
            self._settle(ms)
            yield Row(order_id=key[0], status=status, create_ms=create_ms, pay_ms=pay_ms)
        elif timer is None:
            self.state.update((create_ms, pay_ms, False))
            self.handle.registerTimer(self._timer(create_ms, pay_ms))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        found = self.state.get()
        if found is None:
            return
        create_ms, pay_ms, settled = found
        if settled:
            self.state.clear()
            return
        self._settle(expiredTimerInfo.getExpiryTimeInMs())
        yield Row(order_id=key[0], status="timeout" if create_ms is not None else "no_create", create_ms=create_ms, pay_ms=pay_ms)

    def close(self) -> None:
        pass


def order_status_stream_frame(events: DataFrame, delay: str = "0 seconds", timeout_ms: int = 900_000) -> DataFrame:
    """Outcome rows of a stream of order events, as timers and payments resolve them."""
    kept = events.where(F.col("event_type").isin(CREATE, PAY)).withWatermark("ts", delay).select(
        "order_id", "event_type", "ts", "seq", F.unix_micros("ts").alias("us"))
    found = kept.groupBy("order_id").transformWithState(
        statefulProcessor=OrderStatusProcessor(timeout_ms), outputStructType=OUTPUT,
        outputMode="Append", timeMode="EventTime")
    msg = F.create_map(*[F.lit(x) for pair in MSG.items() for x in pair])
    return found.select("order_id", "status", F.timestamp_millis("create_ms").alias("create_ts"),
                        F.timestamp_millis("pay_ms").alias("pay_ts"),
                        F.timestamp_millis(F.col("create_ms") + F.lit(timeout_ms)).alias("deadline"), msg[F.col("status")].alias("msg"))


def use_rocksdb(spark: SparkSession) -> None:
    """Timers and state of the processor need the RocksDB state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


def order_status_stream(spark: SparkSession, data_dir: str, sink: str | None = None,
                        checkpoint: str | None = None, delay: str = "0 seconds") -> DataFrame:
    """Replay ``order_events`` through the streaming processor and return the outcomes it reported.

    Orders whose timer the final watermark has not reached stay pending,
    exactly as they would in a running stream.
    """
    use_rocksdb(spark)
    run = scratch_path(spark, "order-status")
    sink = sink or f"{run}/out"
    checkpoint = checkpoint or f"{run}/checkpoint"
    schema = read_table(spark, data_dir, "order_events").schema
    events = stream_files(spark, table_path(data_dir, "order_events"), schema)
    q = (order_status_stream_frame(events, delay).writeStream.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).format("parquet").option("path", sink).start())
    q.awaitTermination()
    return spark.read.parquet(sink)
