"""Every status an order reports, from a stream of order events.

The stream's watermark follows its own rule (1 ms below the largest ``ts`` handled before an
event), so the reports depend on the order of the events alone and not on how they are cut
into batches.  A keyed table holds each order's number of reports and its open wait; every
micro-batch goes on from the rows of the batches before it, so running one again changes
nothing.  Paid orders are the main output, ``paid``; ``paid_late``, ``timeout`` and
``no_create`` are side outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timecols import micros
from ..plans.orders import MSG, TIMEOUT, order_waits, wait_reports
from .io import KeyedTable, start
from .outputs import write_outputs

ORDERS = "order_id bigint, reports int, kind int, until bigint, opened_by bigint"
HIGH_WATER = "scope string, high bigint"


def _numbered(waits: DataFrame, orders: DataFrame) -> DataFrame:
    """Reports of ended waits, numbered after the ones their orders have had."""
    reports = wait_reports(waits).join(orders.select("order_id", "reports"), "order_id", "left")
    nth = F.row_number().over(Window.partitionBy("order_id").orderBy("opened_by"))
    return reports.select("order_id", (F.coalesce("reports", F.lit(0)) + nth).alias("report_no"), "status", "msg", "event_seq")


def order_revisions_query(events: DataFrame, folder: str, checkpoint: str, timeout: str = TIMEOUT,
                          available_now: bool = False) -> StreamingQuery:
    """Start the job; its outputs are ``folder/paid`` and one folder per other status."""
    orders = KeyedTable(f"{folder}/_orders", ["order_id"])
    marks = KeyedTable(f"{folder}/_high_water", ["scope"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = orders.read(spark, batch_id, ORDERS).persist()
        batch = batch.select("order_id", "event_type", "seq", "ts").persist()
        before = marks.read(spark, batch_id, HIGH_WATER).first()
        before = before.high if before else None
        newest = batch.agg(F.max(micros(F.col("ts")))).first()[0]
        high = max((m for m in (before, newest) if m is not None), default=None)
        waits, still_open = order_waits(batch, timeout, known.where(F.col("until").isNotNull()).drop("reports"), before)
        pending = still_open.where(F.col("until") > F.lit(high) - 1_000)
        reports = _numbered(waits.join(pending, ["order_id", "opened_by"], "left_anti"), known).persist()
        write_outputs(folder, batch_id, {s: reports.where(F.col("status") == s) for s in MSG})
        counts = reports.groupBy("order_id").agg(F.max("report_no").alias("_n"))
        changed = (pending.join(counts, "order_id", "full").join(known.select("order_id", "reports"), "order_id", "left")
                   .select("order_id", F.coalesce("_n", "reports", F.lit(0)).alias("reports"), "kind", "until", "opened_by"))
        orders.write_batch(changed, batch_id)
        marks.write_batch(spark.createDataFrame([("all", high)], HIGH_WATER), batch_id)
        for frame in (known, batch, reports):
            frame.unpersist()

    return start(events, checkpoint, batch=handle, available_now=available_now)


def pending_reports(spark: SparkSession, folder: str) -> DataFrame:
    """What the orders still waiting report if no further event comes."""
    orders = KeyedTable(f"{folder}/_orders", ["order_id"]).read(spark, schema=ORDERS)
    waits = orders.where(F.col("until").isNotNull()).select(
        "order_id", "opened_by", "kind", "until", F.lit(None).cast("bigint").alias("end_seq"),
        F.lit(None).cast("bigint").alias("end_us"))
    return _numbered(waits, orders)
