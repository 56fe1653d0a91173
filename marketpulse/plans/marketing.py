"""Marketing: channel activity, ad clicks per province, and click-fraud capping.

The daily cap ranks each click within its user, ad and UTC+8 day by
``(ts, seq)``.  The rank is a running count computed per hour of the day and
offset by the counts of earlier hours (``operators.ordered.running_sum``),
so a click farm hammering one ad does not put its whole day in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import day_at
from ..operators.ordered import running_sum, time_bucket
from ..operators.windows import sliding_counts
from ..sources.tables import read_table

CAP = 100
CAP_TZ = "+08:00"
BLACKLIST_MSG = "Click ad over 100 times today."


def rank_clicks(clicks: DataFrame, tz: str = CAP_TZ, bucket_seconds: int = 3600) -> DataFrame:
    """Adds ``day`` (calendar date at ``tz``) and ``click_rank`` within user, ad and day by (ts, seq)."""
    d = clicks.withColumn("day", day_at(F.col("ts"), tz)).withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_sum(d, "_one", ["ts", "seq"], time_bucket("ts", bucket_seconds),
                         keys=["user_id", "ad_id", "day"], out="click_rank")
    return ranked.drop("_one")


def cap_clicks(clicks: DataFrame, max_count: int = CAP, tz: str = CAP_TZ) -> DataFrame:
    """Clicks ranked 1 to ``max_count`` in their user, ad and day; the rest are dropped."""
    return rank_clicks(clicks, tz).where(F.col("click_rank") <= max_count)


def blacklist_warnings(clicks: DataFrame, max_count: int = CAP, tz: str = CAP_TZ) -> DataFrame:
    """One warning per user, ad and day, on the click after the cap."""
    ranked = rank_clicks(clicks, tz).where(F.col("click_rank") == max_count + 1)
    return ranked.select("user_id", "ad_id", "day", "ts", "seq", F.lit(BLACKLIST_MSG).alias("msg"))


def capped_ad_clicks(spark: SparkSession, data_dir: str, max_count: int = CAP, tz: str = CAP_TZ) -> DataFrame:
    """Clicks passing the daily cap: ``seq, user_id, ad_id, province, city, ts, day``."""
    clicks = read_table(spark, data_dir, "ad_clicks")
    return cap_clicks(clicks, max_count, tz).select("seq", "user_id", "ad_id", "province", "city", "ts", "day")


def ad_click_blacklist(spark: SparkSession, data_dir: str, max_count: int = CAP, tz: str = CAP_TZ) -> DataFrame:
    """Blacklist warnings: ``user_id, ad_id, day, ts, seq, msg``."""
    return blacklist_warnings(read_table(spark, data_dir, "ad_clicks"), max_count, tz)


def clicks_by_province(clicks: DataFrame, size: str = "1 hour", slide: str = "5 seconds",
                       max_count: int = CAP, tz: str = CAP_TZ) -> DataFrame:
    """Clicks passing the daily cap per province and sliding window: ``window_end, province, cnt``."""
    passed = cap_clicks(clicks, max_count, tz)
    return sliding_counts(passed.select("province", "ts"), size, slide, ["province"])


def province_ad_clicks(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "5 seconds",
                       max_count: int = CAP, tz: str = CAP_TZ) -> DataFrame:
    """Capped clicks per province in every sliding window: ``window_end, province, cnt``."""
    return clicks_by_province(read_table(spark, data_dir, "ad_clicks"), size, slide, max_count, tz)


def province_click_fraud_daily(spark: SparkSession, data_dir: str, max_count: int = CAP,
                               tz: str = CAP_TZ) -> DataFrame:
    """Per UTC+8 day and province: all clicks, clicks within the cap, clicks dropped."""
    ranked = rank_clicks(read_table(spark, data_dir, "ad_clicks"), tz)
    out = ranked.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("clicks"), F.count(F.when(F.col("click_rank") <= max_count, 1)).alias("passed"))
    return out.withColumn("dropped", F.col("clicks") - F.col("passed"))


def drop_uninstalls(events: DataFrame) -> DataFrame:
    """Rows whose behaviour is not exactly ``uninstall``; null behaviour is kept."""
    return events.where(~F.col("behavior").eqNullSafe(F.lit("uninstall")))


def channel_counts(events: DataFrame, size: str = "1 day", slide: str = "5 seconds") -> DataFrame:
    """``window_start, window_end, channel, behavior, cnt`` over marketing events, uninstalls excluded."""
    kept = drop_uninstalls(events).select("channel", "behavior", "ts")
    return sliding_counts(kept, size, slide, ["channel", "behavior"], with_start=True)


def channel_activity(spark: SparkSession, data_dir: str, size: str = "1 day", slide: str = "5 seconds") -> DataFrame:
    """Actions per channel and behaviour in every sliding window, uninstalls excluded.

    ``window_start, window_end, channel, behavior, cnt``.  Null behaviour is kept.
    """
    return channel_counts(read_table(spark, data_dir, "market_events"), size, slide)


def channel_daily_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per UTC day, channel and behaviour, counted exactly: small groups allow no error."""
    events = read_table(spark, data_dir, "market_events").where(
        F.col("channel").isNotNull() & F.col("behavior").isNotNull())
    return events.groupBy(day_at(F.col("ts")).alias("day"), "channel", "behavior").agg(
        F.count_distinct("user_id").alias("users"))


_RANKED = """
WITH c AS (SELECT *, CAST(timezone('UTC', ts) + INTERVAL 8 HOUR AS DATE) AS day FROM ad_clicks),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY ts, seq) AS click_rank FROM c)
"""

CAPPED_AD_CLICKS_SQL = _RANKED + """
SELECT seq, user_id, ad_id, province, city, ts, day FROM r WHERE click_rank <= 100
"""

AD_CLICK_BLACKLIST_SQL = _RANKED + """
SELECT user_id, ad_id, day, ts, seq, 'Click ad over 100 times today.' AS msg FROM r WHERE click_rank = 101
"""

PROVINCE_AD_CLICKS_SQL = _RANKED + """
SELECT make_timestamptz(e * 5000000) AS window_end, province, count(*) AS cnt
FROM (SELECT province, CAST(floor(epoch_us(ts) / 5000000) AS BIGINT) AS p FROM r WHERE click_rank <= 100) x,
     LATERAL range(p + 1, p + 721) AS g(e)
GROUP BY 1, 2
"""

PROVINCE_CLICK_FRAUD_DAILY_SQL = _RANKED + """
SELECT day, province, count(*) AS clicks, count(*) FILTER (WHERE click_rank <= 100) AS passed,
       count(*) FILTER (WHERE click_rank > 100) AS dropped
FROM r GROUP BY 1, 2
"""

CHANNEL_ACTIVITY_SQL = """
SELECT make_timestamptz((e - 17280) * 5000000) AS window_start, make_timestamptz(e * 5000000) AS window_end,
       channel, behavior, count(*) AS cnt
FROM (SELECT channel, behavior, CAST(floor(epoch_us(ts) / 5000000) AS BIGINT) AS p FROM market_events
      WHERE behavior IS DISTINCT FROM 'uninstall') x,
     LATERAL range(p + 1, p + 17281) AS g(e)
GROUP BY 1, 2, 3, 4
"""
