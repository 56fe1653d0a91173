"""Command line: run a batch job over a folder of tables, or a streaming job.

    python -m marketpulse list
    python -m marketpulse run hot_items --input /data/shop --output /out/hot_items --param n=10
    python -m marketpulse stream hot_items --input /data/shop/user_behavior --output /out/hot_items \\
        --checkpoint /shared/ckpt/hot_items [--available-now]
    python -m marketpulse stream payment_reconciliation --input /data/shop/order_events \\
        --input2 /data/shop/receipts --output /out/reconciliation --checkpoint /shared/ckpt/reconciliation

Thresholds are passed as ``--param name=value`` and converted to the type
of the job's default.  Batch output is written as Parquet into a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans.catalog import jobs
from .session import build_session


def _params(func, pairs):
    sig = inspect.signature(func)
    out = {}
    for pair in pairs or []:
        name, _, text = pair.partition("=")
        default = sig.parameters[name].default
        out[name] = type(default)(text) if default is not inspect.Parameter.empty and default is not None else text
    return out


# Feed of each streaming input when it is read as CSV lines from a topic or a text log.
LINE_FEEDS = {"behavior": "behavior", "market": "marketing", "clicks": "ad_click", "logins": "login",
              "orders": "order", "receipts": "receipt"}


def _typed(raw, kind):
    """Typed rows of one kind from ``offset, value`` lines or messages."""
    from .sources import changelog
    from .sources.lines import ingest_feed

    if kind in LINE_FEEDS:
        typed = ingest_feed(raw, LINE_FEEDS[kind], source_col=None, line_col="value")[0]
        return typed.withColumnRenamed("offset", "seq") if kind != "behavior" else typed
    if kind == "access":
        return raw.withColumnRenamed("value", "line")
    if kind == "users":
        return changelog.ingest_user_changes(raw)[0]
    if kind == "trades":
        return changelog.ingest_trade_changes(raw)[0]
    if kind == "user_elements":
        return changelog.change_elements(raw, changelog.USER_FIELDS)
    if kind == "trade_elements":
        return changelog.change_elements(raw, changelog.TRADE_FIELDS)
    return raw


def _source(spark, path, servers, topic, kind):
    """A streaming input of one kind, from a Parquet folder or file, or from a topic."""
    from .streaming.io import read_topic, stream_files

    if servers:
        return _typed(read_topic(spark, servers, topic), kind)
    df = stream_files(spark, path, spark.read.parquet(path).schema)
    return df if kind in LINE_FEEDS or kind == "access" else _typed(df, kind)


def _stream(args, spark):
    from .plans import orders
    from .sources import changelog
    from .streaming import jobs as sjobs
    from .streaming import detectors
    from .streaming.click_cap import click_cap_query
    from .streaming.hot_pages import hot_pages_query
    from .streaming.ingest import ingest_query
    from .streaming.io import start
    from .streaming.loader import publish_lines
    from .streaming.order_revisions import order_revisions_query
    from .streaming.order_status import order_status_stream_frame, use_rocksdb
    from .streaming.order_timeouts import order_timeouts_stream
    from .streaming.sql_ranking import hot_items_sql_changes

    out, ckpt, now = args.output, args.checkpoint, args.available_now

    def src(kind, which=1):
        path = args.input if which == 1 else args.input2
        topic = args.topic if which == 1 else args.topic2
        return _source(spark, path, args.servers, topic, kind)

    def query(job, *inputs):
        """Start a job that writes its own outputs, with the thresholds given as parameters."""
        return job(*inputs, out, ckpt, available_now=now, **_params(job, args.param))

    def rows(job, *inputs, partition_by=()):
        """Write the rows of a job that returns a stream."""
        return start(job(*inputs, **_params(job, args.param)), ckpt, sink=out, available_now=now, partition_by=partition_by)

    starters = {
        "hot_items": lambda: query(sjobs.hot_items_query, src("behavior")),
        "hot_items_sql": lambda: query(hot_items_sql_changes, src("behavior")),
        "hourly_page_views": lambda: query(sjobs.hourly_page_views_query, src("behavior")),
        "hourly_unique_visitors": lambda: query(sjobs.hourly_unique_visitors_query, src("behavior")),
        "live_unique_visitors_hashed": lambda: query(sjobs.live_unique_visitors_query, src("behavior")),
        "hot_pages": lambda: query(hot_pages_query, src("access")),
        "channel_activity": lambda: query(sjobs.channel_activity_query, src("market")),
        "click_cap": lambda: query(click_cap_query, src("clicks")),
        "repeated_login_fails": lambda: rows(detectors.repeated_fails_stream, src("logins")),
        "consecutive_login_fails": lambda: rows(detectors.consecutive_fails_stream, src("logins")),
        "login_fail_bursts": lambda: rows(detectors.fail_bursts_stream, src("logins")),
        "login_fail_ip_bursts": lambda: rows(detectors.address_bursts_stream, src("logins")),
        "order_status": lambda: rows(order_status_stream_frame, src("orders"), partition_by=["status"]),
        "order_status_revisions": lambda: query(order_revisions_query, src("orders")),
        "order_timeouts": lambda: rows(order_timeouts_stream, src("orders"), partition_by=["status"]),
        "payment_receipt_join": lambda: query(sjobs.payment_join_query, orders.payments(src("orders")),
                                              orders.receipt_rows(src("receipts", 2))),
        "payment_reconciliation": lambda: query(sjobs.reconciliation_query, orders.payments(src("orders")),
                                                orders.receipt_rows(src("receipts", 2))),
        "registrations_by_city": lambda: query(sjobs.registrations_query, src("users")),
        "running_gmv": lambda: query(sjobs.running_gmv_query, src("trades")),
        "gmv_ten_seconds": lambda: query(sjobs.gmv_ten_seconds_query, src("trades")),
        "user_table_merge": lambda: query(sjobs.table_merge_query, src("user_elements"), changelog.USER_FIELDS),
        "trade_table_merge": lambda: query(sjobs.table_merge_query, src("trade_elements"), changelog.TRADE_FIELDS),
        "ingest": lambda: query(ingest_query, src("raw")),
        "load_log_topic": lambda: publish_lines(spark, args.input, ckpt, sink=out, servers=args.servers,
                                                available_now=now),
    }
    if args.job not in starters and args.job != "metrics_feed":
        sys.exit(f"no streaming form for {args.job}; available: {sorted([*starters, 'metrics_feed'])}")
    use_rocksdb(spark)
    if args.job == "metrics_feed":
        queries = query(sjobs.metrics_feed_queries, src("users"), src("trades", 2))
    else:
        queries = [starters[args.job]()]
    for q in queries:
        q.awaitTermination()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="marketpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding the job's <table>.parquet inputs")
    run.add_argument("--output", required=True)
    run.add_argument("--param", action="append")
    stream = sub.add_parser("stream")
    stream.add_argument("job")
    stream.add_argument("--input", help="Parquet folder or file of the job's input table")
    stream.add_argument("--input2", help="second input (receipts, or trades for metrics_feed)")
    stream.add_argument("--servers", help="Kafka servers; read the inputs from --topic/--topic2 instead")
    stream.add_argument("--topic", default="behavior")
    stream.add_argument("--topic2", default="receipt")
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--available-now", action="store_true")
    stream.add_argument("--param", action="append", help="threshold of the job, such as delay='5 seconds' or n=10")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return
    spark = build_session("marketpulse")
    if args.command == "run":
        func = jobs()[args.job]
        func(spark, args.input, **_params(func, args.param)).write.parquet(args.output)
    else:
        _stream(args, spark)


if __name__ == "__main__":
    main()
