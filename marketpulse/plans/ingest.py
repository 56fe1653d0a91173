"""Ingest jobs: raw lines and change-log messages to typed rows, and a quality report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rows import rows_where
from ..session import staged
from ..sources import changelog
from ..sources.access_log import access_parts, access_reason, access_time, ingest_access_log
from ..sources.lines import FEEDS, feed_reason, ingest_feed, split_fields, typed_fields
from ..sources.tables import read_table

QUARANTINE_COLUMNS = ["origin", "feed", "offset", "value", "reason"]


def _feed_job(feed: str):
    def job(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
        return ingest_feed(read_table(spark, data_dir, "log_lines"), feed, on_error)[0]

    job.__name__ = f"ingest_{feed}_lines"
    job.__doc__ = f"Accepted lines of the ``{feed}`` feed of ``log_lines`` as typed rows, keyed by offset."
    return job


ingest_behavior_lines = _feed_job("behavior")
ingest_ad_click_lines = _feed_job("ad_click")
ingest_login_lines = _feed_job("login")
ingest_order_lines = _feed_job("order")
ingest_receipt_lines = _feed_job("receipt")
ingest_marketing_lines = _feed_job("marketing")


def feed_rejects(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Quarantined lines of one feed: ``offset, line, reason``."""
    return ingest_feed(read_table(spark, data_dir, "log_lines"), feed)[1]


def parse_access_log(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Accepted access-log lines as typed requests: ``offset, client, user_id, ts, method, url``."""
    return ingest_access_log(read_table(spark, data_dir, "access_log"), on_error)[0]


def ingest_user_changes(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Accepted user change messages, first changed row only: ``offset, dml_type, id, user_name, city``."""
    return changelog.ingest_user_changes(read_table(spark, data_dir, "user_binlog"), on_error)[0]


def user_changes_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object element of every accepted user change message, with its position."""
    return changelog.user_change_rows(read_table(spark, data_dir, "user_binlog"))[0]


def ingest_trade_changes(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Accepted trade change messages, first changed row converted to typed columns."""
    return changelog.ingest_trade_changes(read_table(spark, data_dir, "trade_binlog"), on_error)[0]


def trade_changes_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every converting element of every well-formed trade change message, with its position."""
    return changelog.trade_change_rows(read_table(spark, data_dir, "trade_binlog"))[0]


def judged_lines(lines: DataFrame) -> DataFrame:
    """Log lines of all feeds, ``source, offset, line``, with the ``reason`` of the rejected ones.

    The feed's validator is chosen per line by a CASE over ``source``, so one scan judges them all.
    """
    split = lines.select("source", "offset", "line", split_fields(F.col("line")).alias("_parts"))
    reason = F.lit("unknown source")
    for name, spec in FEEDS.items():
        typed = F.struct(*typed_fields(spec, F.col("_parts")))
        why = feed_reason(spec, F.col("_parts"), {c: typed[c] for c in spec.columns})
        reason = F.when(F.col("source") == F.lit(name), why).otherwise(reason)
    return split.select("source", "offset", "line", reason.alias("reason"))


def judged_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line and message of the ingest jobs: ``origin, feed, offset, value, reason`` (null when accepted)."""
    columns = ["feed", "offset", "value", "reason"]
    lines = judged_lines(read_table(spark, data_dir, "log_lines")).select(
        F.col("source").alias("feed"), "offset", F.col("line").alias("value"), "reason")
    access = read_table(spark, data_dir, "access_log").select("offset", "line", access_parts(F.col("line")).alias("_p"))
    access = access.select("offset", "line", "_p", access_time(F.col("_p")).alias("ts")).select(
        F.lit("access").alias("feed"), "offset", F.col("line").alias("value"),
        access_reason(F.col("_p"), F.col("ts")).alias("reason"))
    users = changelog.parse_user_changes(read_table(spark, data_dir, "user_binlog"))
    trades = changelog.parse_trade_changes(read_table(spark, data_dir, "trade_binlog"))
    parts = {"log_lines": lines, "access_log": access,
             "user_binlog": users.withColumn("feed", F.lit("user_change")).select(*columns),
             "trade_binlog": trades.withColumn("feed", F.lit("trade_change")).select(*columns)}
    return reduce(DataFrame.unionByName, [d.select(F.lit(name).alias("origin"), *columns) for name, d in parts.items()])


def ingest_rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: input rows, accepted and rejected, as judged by the ingest validators."""
    return judged_inputs(spark, data_dir).groupBy("feed").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
    ).withColumn("rejected", F.col("total") - F.col("accepted"))


def ingest_quarantine(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every rejected line or message, unchanged: ``origin, feed, offset, value, reason``.

    The rejects are written to the table ``store``, by default a new one in the scratch folder,
    and returned from there.  ``streaming.ingest`` adds the rejects of a stream in the same form.
    """
    judged = judged_inputs(spark, data_dir)
    rejected = rows_where(judged, F.col("reason").isNotNull(), QUARANTINE_COLUMNS)
    if store is None:
        return staged(rejected, "quarantine")
    rejected.write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def mend_line(line: Column) -> Column:
    """A feed line without its known formatting faults.

    Carriage returns at the end go, semicolons become commas where the line has no comma, and
    fields lose the spaces around them.
    """
    text = F.regexp_replace(line, "\\r+\\z", "")
    text = F.when(text.contains(","), text).otherwise(F.translate(text, ";", ","))
    return F.array_join(F.transform(F.split(text, ",", -1), lambda field: F.trim(field)), ",")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed lines, mended and judged again: ``offset, feed, mended, recovered``."""
    judged = judged_lines(read_table(spark, data_dir, "log_lines"))
    rejected = rows_where(judged, F.col("reason").isNotNull(), ["source", "offset", "line"])
    again = judged_lines(rejected.withColumn("line", mend_line(F.coalesce("line", F.lit("")))))
    return again.select("offset", F.col("source").alias("feed"), F.col("line").alias("mended"),
                        F.col("reason").isNull().alias("recovered"))


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL over the tables registered as views.

def _duck_typed(kind: str, text: str) -> str:
    if kind == "long":
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    if kind == "epoch_s":
        n = _duck_typed("long", text)
        return f"CASE WHEN ({n}) BETWEEN -62135596800 AND 253402300799 THEN make_timestamptz(({n}) * 1000000) END"
    if kind == "epoch_ms":
        n = _duck_typed("long", text)
        return (f"CASE WHEN ({n}) BETWEEN -62135596800000 AND 253402300799999 "
                f"THEN make_timestamptz(({n}) * 1000) END")
    return text


def _duck_feed_sql(feed: str) -> str:
    spec = FEEDS[feed]
    typed = ",\n    ".join(f"{_duck_typed(kind, f'f[{i + 1}]')} AS {name}" for i, (name, kind) in enumerate(spec.fields))
    checks = " AND ".join([f"len(f) >= {len(spec.fields)}"] +
                          [f"{name} IS NOT NULL" for name, kind in spec.fields if kind != "text"])
    cols = ", ".join(spec.columns)
    return (f"WITH l AS (SELECT \"offset\", string_split(line, ',') AS f FROM log_lines WHERE source = '{feed}'),\n"
            f"t AS (SELECT \"offset\", f,\n    {typed}\n  FROM l)\n"
            f"SELECT \"offset\", {cols} FROM t WHERE {checks}")


INGEST_BEHAVIOR_LINES_SQL = _duck_feed_sql("behavior")
INGEST_AD_CLICK_LINES_SQL = _duck_feed_sql("ad_click")
INGEST_LOGIN_LINES_SQL = _duck_feed_sql("login")
INGEST_ORDER_LINES_SQL = _duck_feed_sql("order")
INGEST_RECEIPT_LINES_SQL = _duck_feed_sql("receipt")
INGEST_MARKETING_LINES_SQL = _duck_feed_sql("marketing")

PARSE_ACCESS_LOG_SQL = """
WITH l AS (SELECT "offset", string_split(rtrim(line, ' '), ' ') AS f FROM access_log),
t AS (SELECT "offset", f,
  CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN timezone('UTC', try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) END AS ts
  FROM l)
SELECT "offset", f[1] AS client, f[2] AS user_id, ts, f[6] AS method, f[7] AS url
FROM t WHERE len(f) >= 7 AND ts IS NOT NULL
"""

_DUCK_ENVELOPE_OK = """json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.data') = 'ARRAY' AND json_array_length(value, '$.data') > 0"""

INGEST_USER_CHANGES_SQL = f"""
SELECT "offset", json_extract_string(value, '$.type') AS dml_type,
       json_extract_string(value, '$.data[0].id') AS id,
       json_extract_string(value, '$.data[0].user_name') AS user_name,
       json_extract_string(value, '$.data[0].city') AS city
FROM user_binlog
WHERE {_DUCK_ENVELOPE_OK} AND json_type(value, '$.data[0]') = 'OBJECT'
"""

USER_CHANGES_ALL_ROWS_SQL = f"""
WITH m AS (SELECT "offset", value FROM user_binlog WHERE {_DUCK_ENVELOPE_OK}),
e AS (SELECT "offset", json_extract_string(value, '$.type') AS dml_type, CAST(p.i AS INTEGER) AS pos,
             json_extract(value, '$.data[' || p.i || ']') AS el
      FROM m, LATERAL range(0, CAST(json_array_length(value, '$.data') AS BIGINT)) AS p(i))
SELECT "offset", pos, dml_type, json_extract_string(el, '$.id') AS id,
       json_extract_string(el, '$.user_name') AS user_name, json_extract_string(el, '$.city') AS city
FROM e WHERE json_type(el) = 'OBJECT'
"""


def _duck_trade(el: str) -> str:
    def text(n):
        return f"json_extract_string({el}, '$.{n}')"

    def long(n):
        return f"CASE WHEN regexp_full_match({text(n)}, '-?[0-9]+') THEN TRY_CAST({text(n)} AS BIGINT) END"

    return f"""{long('id')} AS id, {long('order_id')} AS order_id,
    CASE WHEN regexp_full_match({text('buy_count')}, '-?[0-9]+') THEN TRY_CAST({text('buy_count')} AS INTEGER) END
      AS buy_count,
    {text('p_id')} AS p_id,
    CASE WHEN regexp_full_match({text('total_price')}, '-?[0-9]+([.][0-9]{{1,2}})?')
         THEN TRY_CAST({text('total_price')} AS DECIMAL(18,2)) END AS total_price,
    CASE WHEN regexp_full_match({text('create_time')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN timezone('UTC', try_strptime({text('create_time')}, '%Y-%m-%d %H:%M:%S')) - INTERVAL 8 HOUR END AS ts,
    {long('user_id')} AS user_id, {text('order_status')} AS order_status"""


_TRADE_OK = ("id IS NOT NULL AND order_id IS NOT NULL AND user_id IS NOT NULL AND buy_count IS NOT NULL "
             "AND total_price IS NOT NULL AND ts IS NOT NULL")

INGEST_TRADE_CHANGES_SQL = f"""
WITH t AS (
  SELECT "offset", json_extract_string(value, '$.type') AS dml_type, {_duck_trade("json_extract(value, '$.data[0]')")}
  FROM trade_binlog WHERE {_DUCK_ENVELOPE_OK})
SELECT * FROM t WHERE {_TRADE_OK}
"""

TRADE_CHANGES_ALL_ROWS_SQL = f"""
WITH m AS (SELECT "offset", value FROM trade_binlog WHERE {_DUCK_ENVELOPE_OK}),
e AS (SELECT "offset", json_extract_string(value, '$.type') AS dml_type, CAST(p.i AS INTEGER) AS pos,
             json_extract(value, '$.data[' || p.i || ']') AS el
      FROM m, LATERAL range(0, CAST(json_array_length(value, '$.data') AS BIGINT)) AS p(i)),
t AS (SELECT "offset", pos, dml_type, {_duck_trade("el")} FROM e)
SELECT * FROM t WHERE {_TRADE_OK}
"""


def _duck_rejects_summary() -> str:
    parts = []
    for name in FEEDS:
        parts.append(f"SELECT '{name}' AS feed, count(*) AS accepted FROM ({_duck_feed_sql(name)})")
    parts.append(f"SELECT 'access' AS feed, count(*) FROM ({PARSE_ACCESS_LOG_SQL})")
    parts.append(f"SELECT 'user_change' AS feed, count(*) FROM ({INGEST_USER_CHANGES_SQL})")
    parts.append(f"SELECT 'trade_change' AS feed, count(*) FROM ({INGEST_TRADE_CHANGES_SQL})")
    accepted_sql = "\nUNION ALL\n".join(parts)
    return f"""
WITH a AS ({accepted_sql}),
t AS (SELECT source AS feed, count(*) AS total FROM log_lines GROUP BY source
      UNION ALL SELECT 'access', count(*) FROM access_log
      UNION ALL SELECT 'user_change', count(*) FROM user_binlog
      UNION ALL SELECT 'trade_change', count(*) FROM trade_binlog)
SELECT t.feed, t.total, coalesce(a.accepted, 0) AS accepted, t.total - coalesce(a.accepted, 0) AS rejected
FROM t LEFT JOIN a ON a.feed = t.feed
"""


INGEST_REJECTS_SUMMARY_SQL = _duck_rejects_summary()
