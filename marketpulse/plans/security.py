"""Failed-login detectors and their daily dashboard.

Each detector needs a user's neighbouring events in some order.  Neighbours
come from ``operators.ordered``: computed per (user, hour) or (user, seq
range) and carried across bucket borders by a small table, so a user flooding
the log with attempts is spread over many tasks.

* consecutive: a failure whose next event (by ts, then seq) is a failure
  less than ``within`` later.
* repeated: in arrival order (seq), a failure whose previous event is a
  failure less than ``within`` earlier (signed, so older failures warn).
* bursts: a failure opens a period ``[t0, t0 + within]``; failures inside
  join it, any other event inside cancels it, and the first event after it
  closes it.  ``operators.periods`` finds them, spreading one user's or one
  address's attempts over as many tasks as they cover hours.
* address bursts: the same periods per source address over failures alone,
  kept where they name several users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import day_at, duration_micros, micros
from ..operators.ordered import following_first, number_bucket, preceding_last, time_bucket
from ..operators.periods import ENDS, periods
from ..sources.tables import read_table

FAIL = "fail"
WITHIN = "2 seconds"
SEQ_BUCKET = 1 << 22
TIME_BUCKET_SECONDS = 3600


def _is_fail(col: str = "event_type"):
    return F.coalesce(F.col(col) == F.lit(FAIL), F.lit(False))


def consecutive_fails(logins: DataFrame, within: str = WITHIN) -> DataFrame:
    """Failure pairs adjacent in event time: ``user_id, first_fail_ts, second_fail_ts, first_seq, second_seq, msg``."""
    d = following_first(logins.select("user_id", "ts", "seq", "event_type"), ["user_id"], ["ts", "seq"],
                        time_bucket("ts", TIME_BUCKET_SECONDS), ["event_type"], out="_next")
    nxt = F.col("_next")
    hit = _is_fail() & F.coalesce(nxt["event_type"] == F.lit(FAIL), F.lit(False)) & (
        micros(nxt["ts"]) - micros(F.col("ts")) < F.lit(duration_micros(within)))
    return d.where(hit).select(
        "user_id", F.col("ts").alias("first_fail_ts"), nxt["ts"].alias("second_fail_ts"),
        F.col("seq").alias("first_seq"), nxt["seq"].alias("second_seq"), F.lit("login fail").alias("msg"))


def repeated_fails(logins: DataFrame, within: str = WITHIN) -> DataFrame:
    """Failures right after a failure in arrival order: ``user_id, first_fail_ts, last_fail_ts, seq, msg``."""
    d = preceding_last(logins.select("user_id", "ts", "seq", "event_type"), ["user_id"], ["seq"],
                       number_bucket("seq", SEQ_BUCKET), ["ts", "event_type"], out="_prev")
    prev = F.col("_prev")
    hit = _is_fail() & F.coalesce(prev["event_type"] == F.lit(FAIL), F.lit(False)) & (
        micros(F.col("ts")) - micros(prev["ts"]) < F.lit(duration_micros(within)))
    return d.where(hit).select("user_id", prev["ts"].alias("first_fail_ts"), F.col("ts").alias("last_fail_ts"),
                               "seq", F.lit("login fail 2 times in 2s").alias("msg"))


def fail_bursts(logins: DataFrame, within: str = WITHIN, min_fails: int = 2) -> DataFrame:
    """Bursts of failures: ``user_id, first_fail_ts, last_fail_ts, fail_count, msg``."""
    members = _burst_rows(logins, "user_id", _is_fail(), within)
    bursts = members.groupBy("user_id", "opened_by").agg(
        F.min("ts").alias("first_fail_ts"), F.max("ts").alias("last_fail_ts"), F.count(F.lit(1)).cast("int").alias("fail_count"),
        F.max(F.col("role") == F.lit(ENDS)).alias("_cancelled"))
    return bursts.where(~F.col("_cancelled") & (F.col("fail_count") >= min_fails)).select(
        "user_id", "first_fail_ts", "last_fail_ts", "fail_count",
        F.concat(F.lit("login fail in 2s for "), F.col("fail_count").cast("string"), F.lit(" times.")).alias("msg"))


def _burst_rows(logins: DataFrame, key: str, fails: Column, within: str) -> DataFrame:
    """Every login row of a burst of ``key``, with the ``seq`` of the failure that opened it."""
    at = micros(F.col("ts"))
    columns = list(dict.fromkeys([key, "user_id", "ts", "seq"]))
    rows, _ = periods(logins.select(*columns, fails.alias("_fail")), [key], ["ts", "seq"], "seq",
                      kind=F.when(F.col("_fail"), 0).otherwise(1), clock=at,
                      until=F.when(F.col("_fail"), at + F.lit(duration_micros(within) + 1)),
                      block=time_bucket("ts", TIME_BUCKET_SECONDS), payload=columns, opening=(0,))
    return rows


def address_bursts(logins: DataFrame, within: str = WITHIN, min_users: int = 2) -> DataFrame:
    """Bursts of failures from one address: ``ip, first_fail_ts, last_fail_ts, fail_count, users``.

    Only failures count, so a right guess between them hides nothing; a burst is kept when it
    names at least ``min_users`` users.
    """
    members = _burst_rows(logins.where(_is_fail()), "ip", F.lit(True), within)
    per_user = members.groupBy("ip", "opened_by", "user_id").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"))
    bursts = per_user.groupBy("ip", "opened_by").agg(
        F.min("_first").alias("first_fail_ts"), F.max("_last").alias("last_fail_ts"), F.sum("_n").alias("fail_count"),
        F.count(F.lit(1)).alias("users"))
    return bursts.where(F.col("users") >= min_users).drop("opened_by")


def login_fail_ip_bursts(spark: SparkSession, data_dir: str, within: str = WITHIN, min_users: int = 2) -> DataFrame:
    """Addresses whose failed logins name several users within ``within`` of a first failure."""
    return address_bursts(read_table(spark, data_dir, "gateway_logins"), within, min_users)


def consecutive_login_fails(spark: SparkSession, data_dir: str, within: str = WITHIN) -> DataFrame:
    """A failure directly followed, in event time, by another failure less than ``within`` later."""
    return consecutive_fails(read_table(spark, data_dir, "login_events"), within)


def repeated_login_fails(spark: SparkSession, data_dir: str, within: str = WITHIN) -> DataFrame:
    """In arrival order, a failure following a failure of the same user less than ``within`` later."""
    return repeated_fails(read_table(spark, data_dir, "login_events"), within)


def login_fail_bursts(spark: SparkSession, data_dir: str, within: str = WITHIN, min_fails: int = 2) -> DataFrame:
    """Bursts of at least ``min_fails`` failures within ``within`` of the first, not cancelled."""
    return fail_bursts(read_table(spark, data_dir, "login_events"), within, min_fails)


def daily_login_alerts(spark: SparkSession, data_dir: str, within: str = WITHIN) -> DataFrame:
    """Per UTC day and detector: warnings and distinct users named, by the first failure's day."""
    logins = read_table(spark, data_dir, "login_events")
    parts = [
        fail_bursts(logins, within).select("user_id", "first_fail_ts", F.lit("bursts").alias("detector")),
        repeated_fails(logins, within).select("user_id", "first_fail_ts", F.lit("repeated").alias("detector")),
        consecutive_fails(logins, within).select("user_id", "first_fail_ts", F.lit("consecutive").alias("detector")),
    ]
    alerts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return alerts.groupBy(day_at(F.col("first_fail_ts")).alias("day"), "detector").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("user_id").alias("users"))


CONSECUTIVE_LOGIN_FAILS_SQL = """
WITH e AS (SELECT *, lead(ts) OVER w AS nts, lead(seq) OVER w AS nseq, lead(event_type) OVER w AS ntype
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, ts AS first_fail_ts, nts AS second_fail_ts, seq AS first_seq, nseq AS second_seq, 'login fail' AS msg
FROM e WHERE event_type = 'fail' AND ntype = 'fail' AND epoch_us(nts) - epoch_us(ts) < 2000000
"""

REPEATED_LOGIN_FAILS_SQL = """
WITH e AS (SELECT *, lag(ts) OVER w AS pts, lag(event_type) OVER w AS ptype
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, pts AS first_fail_ts, ts AS last_fail_ts, seq, 'login fail 2 times in 2s' AS msg
FROM e WHERE event_type = 'fail' AND ptype = 'fail' AND epoch_us(ts) - epoch_us(pts) < 2000000
"""

# Row-by-row state machine per user as a recursive query.
LOGIN_FAIL_BURSTS_SQL = """
WITH RECURSIVE e AS (
  SELECT user_id, epoch_us(ts) AS t, coalesce(event_type = 'fail', false) AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
  FROM login_events),
s AS (
  SELECT user_id, i, CASE WHEN f THEN t END AS st, CASE WHEN f THEN t END AS lt, CASE WHEN f THEN 1 ELSE 0 END AS n,
         CAST(NULL AS BIGINT) AS est, CAST(NULL AS BIGINT) AS elt, CAST(NULL AS INTEGER) AS en
  FROM e WHERE i = 1
  UNION ALL
  SELECT s.user_id, e.i,
    CASE WHEN s.st IS NOT NULL AND e.t <= s.st + 2000000 THEN (CASE WHEN e.f THEN s.st END)
         ELSE (CASE WHEN e.f THEN e.t END) END,
    CASE WHEN s.st IS NOT NULL AND e.t <= s.st + 2000000 THEN (CASE WHEN e.f THEN e.t END)
         ELSE (CASE WHEN e.f THEN e.t END) END,
    CASE WHEN s.st IS NOT NULL AND e.t <= s.st + 2000000 THEN (CASE WHEN e.f THEN s.n + 1 ELSE 0 END)
         ELSE (CASE WHEN e.f THEN 1 ELSE 0 END) END,
    CASE WHEN s.st IS NOT NULL AND e.t > s.st + 2000000 THEN s.st END,
    CASE WHEN s.st IS NOT NULL AND e.t > s.st + 2000000 THEN s.lt END,
    CASE WHEN s.st IS NOT NULL AND e.t > s.st + 2000000 THEN s.n END
  FROM s JOIN e ON e.user_id = s.user_id AND e.i = s.i + 1),
last AS (SELECT user_id, max(i) AS i FROM e GROUP BY user_id),
b AS (SELECT user_id, est AS st, elt AS lt, en AS n FROM s WHERE est IS NOT NULL
      UNION ALL
      SELECT s.user_id, st, lt, n FROM s JOIN last USING (user_id, i) WHERE st IS NOT NULL)
SELECT user_id, make_timestamptz(st) AS first_fail_ts, make_timestamptz(lt) AS last_fail_ts,
       CAST(n AS INTEGER) AS fail_count, 'login fail in 2s for ' || n || ' times.' AS msg
FROM b WHERE n >= 2
"""

DAILY_LOGIN_ALERTS_SQL = """
WITH a AS (
  SELECT user_id, first_fail_ts, 'bursts' AS detector FROM (""" + LOGIN_FAIL_BURSTS_SQL + """)
  UNION ALL SELECT user_id, first_fail_ts, 'repeated' FROM (""" + REPEATED_LOGIN_FAILS_SQL + """)
  UNION ALL SELECT user_id, first_fail_ts, 'consecutive' FROM (""" + CONSECUTIVE_LOGIN_FAILS_SQL + """))
SELECT CAST(first_fail_ts AS DATE) AS day, detector, count(*) AS alerts, count(DISTINCT user_id) AS users
FROM a GROUP BY 1, 2
"""

LOGIN_FAIL_IP_BURSTS_SQL = """
WITH RECURSIVE e AS (
  SELECT ip, user_id, ts, row_number() OVER (PARTITION BY ip ORDER BY ts, seq) AS i
  FROM gateway_logins WHERE event_type = 'fail'),
s AS (
  SELECT ip, user_id, ts, i, ts AS t0 FROM e WHERE i = 1
  UNION ALL
  SELECT e.ip, e.user_id, e.ts, e.i, CASE WHEN e.ts <= s.t0 + INTERVAL 2 SECOND THEN s.t0 ELSE e.ts END
  FROM s JOIN e ON e.ip = s.ip AND e.i = s.i + 1)
SELECT ip, t0 AS first_fail_ts, max(ts) AS last_fail_ts, count(*) AS fail_count, count(DISTINCT user_id) AS users
FROM s GROUP BY ip, t0 HAVING count(DISTINCT user_id) >= 2
"""
