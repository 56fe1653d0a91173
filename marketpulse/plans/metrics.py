"""Realtime order monitoring: registrations, GMV and current tables from change logs.

Running totals follow the log's offset order.  They are prefix sums per
offset range, offset by the totals of earlier ranges from a small table
(``operators.ordered.running_sum``), so neither a busy city nor the
site-wide total runs in a single task.  Money is summed as exact decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import metric_line, money_text
from ..functions.timecols import duration_micros, from_micros, micros
from ..operators.ordered import number_bucket, running_sum
from ..sources import changelog
from ..sources.tables import read_table

INSERT = "INSERT"
OFFSET_BUCKET = 1 << 22
GMV_TYPE = "decimal(28,2)"

# Metric names and dimensions of the monitoring feed.
REGISTRATIONS_METRIC = "MAccRegisterUserCntPerCity"
TOTAL_GMV_METRIC, TOTAL_GMV_DIMENSION = "MAccTradePrice", "全站成交额"
WINDOW_GMV_METRIC, WINDOW_GMV_DIMENSION = "lastTenSec_GMV", "过去10s"


def inserted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    users = changelog.ingest_user_changes(read_table(spark, data_dir, "user_binlog"))[0]
    return users.where(F.col("dml_type") == INSERT)


def inserted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = changelog.ingest_trade_changes(read_table(spark, data_dir, "trade_binlog"))[0]
    return trades.where(F.col("dml_type") == INSERT)


def only_inserts(changes: DataFrame) -> DataFrame:
    """Changes of type exactly ``INSERT``: updates and deletes never adjust a total."""
    return changes.where(F.col("dml_type") == INSERT)


def registrations_running(users: DataFrame) -> DataFrame:
    """Per user change in offset order: ``offset, city, cnt`` of inserts so far in that city."""
    inserted = only_inserts(users).select("offset", "city", F.lit(1).cast("bigint").alias("_one"))
    out = running_sum(inserted, "_one", ["offset"], number_bucket("offset", OFFSET_BUCKET), keys=["city"],
                      out="cnt", null_safe=True)
    return out.select("offset", "city", F.col("cnt").cast("bigint").alias("cnt"))


def gmv_running(trades: DataFrame) -> DataFrame:
    """Per trade change in offset order: ``offset, total_price, gmv`` of inserts so far."""
    inserted = only_inserts(trades).select("offset", "total_price")
    out = running_sum(inserted, "total_price", ["offset"], number_bucket("offset", OFFSET_BUCKET), out="gmv")
    return out.select("offset", "total_price", F.col("gmv").cast(GMV_TYPE).alias("gmv"))


def windowed_gmv(trades: DataFrame, size: str = "10 seconds") -> DataFrame:
    """GMV of inserted trades per tumbling window of creation time: ``window_start, window_end, gmv``."""
    s = duration_micros(size)
    idx = F.floor(micros(F.col("ts")) / F.lit(s))
    out = only_inserts(trades).groupBy(idx.alias("_w")).agg(F.sum("total_price").alias("gmv"))
    return out.select(from_micros(F.col("_w") * s).alias("window_start"),
                      from_micros((F.col("_w") + 1) * s).alias("window_end"), F.col("gmv").cast(GMV_TYPE).alias("gmv"))


def running_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inserted user message, in offset order: ``offset, city, cnt`` so far in that city."""
    return registrations_running(changelog.ingest_user_changes(read_table(spark, data_dir, "user_binlog"))[0])


def running_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inserted trade message, in offset order: ``offset, total_price, gmv`` so far."""
    return gmv_running(changelog.ingest_trade_changes(read_table(spark, data_dir, "trade_binlog"))[0])


def gmv_ten_seconds(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """GMV of inserted trades per tumbling window of creation time: ``window_start, window_end, gmv``."""
    return windowed_gmv(changelog.ingest_trade_changes(read_table(spark, data_dir, "trade_binlog"))[0], size)


def registrations_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted users per city (exact text; null city is one group): ``city, cnt``."""
    return inserted_users(spark, data_dir).groupBy("city").agg(F.count(F.lit(1)).alias("cnt"))


def metric_rows(registrations: DataFrame, total_gmv: DataFrame, window_gmv: DataFrame) -> DataFrame:
    """The three feeds as ``metric, dimension, value, line`` rows for one shared sink."""
    reg = registrations.select(F.lit(REGISTRATIONS_METRIC).alias("metric"),
                               F.coalesce(F.col("city"), F.lit("null")).alias("dimension"),
                               F.concat(F.col("cnt").cast("string"), F.lit(".0")).alias("value"))
    total = total_gmv.select(F.lit(TOTAL_GMV_METRIC).alias("metric"), F.lit(TOTAL_GMV_DIMENSION).alias("dimension"),
                             money_text(F.col("gmv")).alias("value"))
    window = window_gmv.select(F.lit(WINDOW_GMV_METRIC).alias("metric"), F.lit(WINDOW_GMV_DIMENSION).alias("dimension"),
                               money_text(F.col("gmv")).alias("value"))
    rows = reg.unionByName(total).unionByName(window)
    return rows.withColumn("line", metric_line("metric", "dimension", "value"))


def metrics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per city, running GMV and ten-second GMV as metric tuples."""
    return metric_rows(running_registrations(spark, data_dir), running_gmv(spark, data_dir),
                       gmv_ten_seconds(spark, data_dir))


def gmv_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted trades and their GMV per buyer city (the city of the user's first insert)."""
    users = inserted_users(spark, data_dir).groupBy("id").agg(F.min(F.struct("offset", "city")).alias("_u"))
    users = users.select(F.col("id").alias("_uid"), F.col("_u.city").alias("city"))
    trades = inserted_trades(spark, data_dir).select(F.col("user_id").cast("string").alias("_tid"), "total_price")
    joined = trades.join(users, trades["_tid"] == users["_uid"], "left")
    return joined.groupBy("city").agg(F.count(F.lit(1)).alias("trades"),
                                      F.sum("total_price").cast(GMV_TYPE).alias("gmv"))


def merge_changes(elements: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Current rows after applying changes in (offset, pos) order: inserts and updates set, deletes remove.

    The last change per id wins, found by a ``max`` of structs ordered by
    (offset, pos): an aggregation with map-side combining, not a sort.
    """
    kept = elements.where(F.col("id").isNotNull() & F.col("dml_type").isin("INSERT", "UPDATE", "DELETE"))
    values = [c for c in fields if c != "id"]
    last = kept.groupBy("id").agg(F.max(F.struct("offset", "pos", "dml_type", *values)).alias("_l"))
    live = last.where(F.col("_l.dml_type") != "DELETE")
    return live.select("id", *[F.col(f"_l.{c}").alias(c) for c in values], F.col("_l.offset").alias("last_offset"))


def user_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table as left by the whole change log: ``id, user_name, city, last_offset``."""
    elements = changelog.change_elements(read_table(spark, data_dir, "user_binlog"), changelog.USER_FIELDS)
    return merge_changes(elements, changelog.USER_FIELDS)


def trade_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades table as left by the whole change log, fields as text, with ``last_offset``."""
    elements = changelog.change_elements(read_table(spark, data_dir, "trade_binlog"), changelog.TRADE_FIELDS)
    return merge_changes(elements, changelog.TRADE_FIELDS)


def _duck_sql():
    from .ingest import INGEST_TRADE_CHANGES_SQL, INGEST_USER_CHANGES_SQL, USER_CHANGES_ALL_ROWS_SQL
    users = f"(SELECT * FROM ({INGEST_USER_CHANGES_SQL}) WHERE dml_type = 'INSERT')"
    trades = f"(SELECT * FROM ({INGEST_TRADE_CHANGES_SQL}) WHERE dml_type = 'INSERT')"
    sql = {}
    sql["running_registrations"] = f"""
SELECT "offset", city, count(*) OVER (PARTITION BY city ORDER BY "offset") AS cnt FROM {users}"""
    sql["running_gmv"] = f"""
SELECT "offset", total_price, CAST(sum(total_price) OVER (ORDER BY "offset") AS DECIMAL(28,2)) AS gmv FROM {trades}"""
    sql["gmv_ten_seconds"] = f"""
SELECT make_timestamptz(w * 10000000) AS window_start, make_timestamptz((w + 1) * 10000000) AS window_end,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS gmv
FROM (SELECT CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) AS w, total_price FROM {trades}) GROUP BY w"""
    sql["registrations_by_city"] = f"SELECT city, count(*) AS cnt FROM {users} GROUP BY city"
    sql["gmv_by_city"] = f"""
WITH u AS (SELECT id, arg_min(city, "offset") AS city FROM {users} GROUP BY id)
SELECT u.city, count(*) AS trades, CAST(sum(total_price) AS DECIMAL(28,2)) AS gmv
FROM {trades} t LEFT JOIN u ON u.id = CAST(t.user_id AS VARCHAR) GROUP BY u.city"""
    sql["metrics_feed"] = f"""
WITH f AS (
  SELECT 'MAccRegisterUserCntPerCity' AS metric, coalesce(city, 'null') AS dimension, cnt || '.0' AS value
  FROM ({sql['running_registrations']})
  UNION ALL SELECT 'MAccTradePrice', '全站成交额', CAST(gmv AS VARCHAR) FROM ({sql['running_gmv']})
  UNION ALL SELECT 'lastTenSec_GMV', '过去10s', CAST(gmv AS VARCHAR) FROM ({sql['gmv_ten_seconds']}))
SELECT metric, dimension, value, '(' || metric || ',' || dimension || ',' || value || ')' AS line FROM f"""
    sql["user_table_merge"] = f"""
WITH e AS (SELECT * FROM ({USER_CHANGES_ALL_ROWS_SQL}) WHERE id IS NOT NULL AND dml_type IN ('INSERT', 'UPDATE', 'DELETE')),
l AS (SELECT id, arg_max((dml_type, user_name, city, "offset"), ("offset", pos)) AS v FROM e GROUP BY id)
SELECT id, v[2] AS user_name, v[3] AS city, v[4] AS last_offset FROM l WHERE v[1] <> 'DELETE'"""
    fields = ["order_id", "buy_count", "p_id", "total_price", "create_time", "user_id", "order_status"]
    elems = """
WITH m AS (SELECT "offset", value FROM trade_binlog WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.data') = 'ARRAY' AND json_array_length(value, '$.data') > 0),
e AS (SELECT "offset", json_extract_string(value, '$.type') AS dml_type, CAST(p.i AS INTEGER) AS pos,
             json_extract(value, '$.data[' || p.i || ']') AS el
      FROM m, LATERAL range(0, CAST(json_array_length(value, '$.data') AS BIGINT)) AS p(i)),
x AS (SELECT "offset", pos, dml_type, json_extract_string(el, '$.id') AS id, """ + ", ".join(
        f"json_extract_string(el, '$.{f}') AS {f}" for f in fields) + """
      FROM e WHERE json_type(el) = 'OBJECT'),
k AS (SELECT * FROM x WHERE id IS NOT NULL AND dml_type IN ('INSERT', 'UPDATE', 'DELETE')),
l AS (SELECT id, arg_max((dml_type, """ + ", ".join(fields) + """, "offset"), ("offset", pos)) AS v FROM k GROUP BY id)
SELECT id, """ + ", ".join(f"v[{i + 2}] AS {f}" for i, f in enumerate(fields)) + f""", v[{len(fields) + 2}] AS last_offset
FROM l WHERE v[1] <> 'DELETE'"""
    sql["trade_table_merge"] = elems
    return sql


_SQL = _duck_sql()
RUNNING_REGISTRATIONS_SQL = _SQL["running_registrations"]
RUNNING_GMV_SQL = _SQL["running_gmv"]
GMV_TEN_SECONDS_SQL = _SQL["gmv_ten_seconds"]
REGISTRATIONS_BY_CITY_SQL = _SQL["registrations_by_city"]
GMV_BY_CITY_SQL = _SQL["gmv_by_city"]
METRICS_FEED_SQL = _SQL["metrics_feed"]
USER_TABLE_MERGE_SQL = _SQL["user_table_merge"]
TRADE_TABLE_MERGE_SQL = _SQL["trade_table_merge"]
