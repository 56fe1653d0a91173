import pytest
from pyspark.sql import functions as F

from marketpulse.operators.ordered import number_bucket, running_sum
from marketpulse.plans import metrics
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize("job,sql", [
    (metrics.running_registrations, metrics.RUNNING_REGISTRATIONS_SQL),
    (metrics.running_gmv, metrics.RUNNING_GMV_SQL),
    (metrics.gmv_ten_seconds, metrics.GMV_TEN_SECONDS_SQL),
    (metrics.registrations_by_city, metrics.REGISTRATIONS_BY_CITY_SQL),
    (metrics.gmv_by_city, metrics.GMV_BY_CITY_SQL),
    (metrics.metrics_feed, metrics.METRICS_FEED_SQL),
    (metrics.user_table_merge, metrics.USER_TABLE_MERGE_SQL),
    (metrics.trade_table_merge, metrics.TRADE_TABLE_MERGE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_metrics_match_sql(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), odd_dir, sql)


def test_running_count_example(spark):
    cities = ["shanghai", "beijing", "beijing", "suzhou", "beijing", None]
    df = spark.createDataFrame([(i * 10, c, 1) for i, c in enumerate(cities)], "offset long, city string, one long")
    # A bucket width of 20 puts the rows in three buckets, so the carry across buckets is exercised.
    out = running_sum(df, "one", ["offset"], number_bucket("offset", 20), keys=["city"], out="cnt", null_safe=True)
    assert [r.cnt for r in out.orderBy("offset").collect()] == [1, 1, 2, 1, 3, 1]


def test_money_text(spark):
    from marketpulse.functions.text import money_text
    df = spark.createDataFrame([("1234.5",), ("0.5",), ("10000000",)], "v string")
    got = [r.t for r in df.select(money_text(F.col("v").cast("decimal(28,2)")).alias("t")).collect()]
    assert got == ["1234.50", "0.50", "10000000.00"]
