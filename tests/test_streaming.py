import datetime as dt
import os

from pyspark.sql import functions as F
from marketpulse.sources.tables import read_table
from marketpulse.streaming import sql_ranking
from marketpulse.streaming.io import KeyedTable, read_parquet_stream, start
from marketpulse.streaming.pane_windows import pane_window_query
from tests.conftest import normalized_rows

FAR = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def _parts(df, column, parts):
    """``df`` cut into ``parts`` consecutive ranges of ``column``."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if isinstance(lo, dt.datetime):
        lo, hi = lo.timestamp(), hi.timestamp()
        col = F.unix_micros(F.col(column)) / 1e6
    else:
        col = F.col(column)
    step = (hi - lo) / parts + 1
    return [df.where((col >= lo + i * step) & (col < lo + (i + 1) * step)) for i in range(parts)]


def _stage(df, folder, column, parts):
    """Write ``df`` as ``parts`` files in order of ``column``, so a stream sees several batches."""
    for part in _parts(df, column, parts):
        part.coalesce(1).write.mode("append").parquet(folder)


def _behavior_with_sentinel(spark, sf_small):
    behavior = read_table(spark, sf_small, "user_behavior").select("user_id", "item_id", "category_id", "behavior", "ts")
    # A made-up view far in the future closes every real window.
    sentinel = spark.createDataFrame([(0, 0, 0, "pv", FAR)], behavior.schema)
    return behavior, sentinel


def _binlog_stream(spark, sf_small, name, tmp_path):
    raw = read_table(spark, sf_small, name)
    src = str(tmp_path / name)
    _stage(raw, src, "offset", 3)
    return read_parquet_stream(spark, src, raw.schema, max_files=1)


def test_keyed_table_replay_is_idempotent(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    table.write_batch(first, 0)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    before = normalized_rows(table.read(spark).collect())
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    assert normalized_rows(table.read(spark).collect()) == before == [("a", 5), ("b", 2)]
    assert os.path.isdir(str(tmp_path / "t" / "batch=1"))


def test_hot_pages_stream_equals_batch(spark, sf_small, tmp_path):
    from marketpulse.plans import pages
    from marketpulse.streaming.hot_pages import current_rankings, hot_pages_query
    lines = read_table(spark, sf_small, "access_log")
    src = str(tmp_path / "in")
    _stage(lines, src, "offset", 3)
    stream = read_parquet_stream(spark, src, lines.schema, max_files=1)
    hot_pages_query(stream, str(tmp_path / "hp"), str(tmp_path / "c"), available_now=True).awaitTermination()
    got = current_rankings(spark, str(tmp_path / "hp"))
    assert normalized_rows(got.collect()) == normalized_rows(pages.hot_pages(spark, sf_small).collect())
    late = spark.read.parquet(str(tmp_path / "hp" / "late")).drop("batch")
    assert normalized_rows(late.collect()) == normalized_rows(pages.late_access_rows(spark, sf_small).collect())


def test_wide_windows_count_late_rows_until_they_are_emitted(spark, tmp_path):
    # Made-up events: the second file is late for a few windows only.
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    src = str(tmp_path / "in")
    for seconds in ([0, 21], [19, 20], [200]):
        rows = [("a", start + dt.timedelta(seconds=x)) for x in seconds]
        spark.createDataFrame(rows, "key string, ts timestamp").coalesce(1).write.mode("append").parquet(src)
    stream = read_parquet_stream(spark, src, "key string, ts timestamp", max_files=1)
    pane_window_query(stream, ["key"], str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "c"),
                      "60 seconds", "5 seconds", available_now=True).awaitTermination()
    got = {int((r.window_end.replace(tzinfo=dt.timezone.utc) - start).total_seconds()): r.cnt
           for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    expected = {end: sum(end - 60 <= x < end for x in (0, 19, 20, 21)) for end in range(25, 85, 5)}
    assert {end: n for end, n in got.items() if end in expected} == {end: n for end, n in expected.items() if n}


def test_ranking_changes_survive_a_repeated_batch(spark, tmp_path, monkeypatch):
    batches = []

    def twice(df, checkpoint, batch, **options):
        def run(rows, batch_id):
            rows = rows.persist()
            batch(rows, batch_id)
            once = spark.read.parquet(f"{tmp_path}/out/changes/batch={batch_id}").collect()
            batch(rows, batch_id)
            again = spark.read.parquet(f"{tmp_path}/out/changes/batch={batch_id}").collect()
            batches.append((normalized_rows(once), normalized_rows(again)))
        return start(df, checkpoint, batch=run, **options)

    monkeypatch.setattr(sql_ranking, "start", twice)
    schema = "user_id long, item_id long, category_id int, behavior string, ts timestamp"
    at = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)
    src = str(tmp_path / "in")
    for items in ([1, 1, 2], [2, 2, 3]):  # made-up views
        spark.createDataFrame([(7, i, 1, "pv", at) for i in items], schema).coalesce(1).write.mode("append").parquet(src)
    stream = read_parquet_stream(spark, src, schema, max_files=1)
    sql_ranking.hot_items_sql_changes(stream, str(tmp_path / "out"), str(tmp_path / "c"), available_now=True).awaitTermination()
    assert len(batches) >= 2 and all(once and once == again for once, again in batches[:2])
