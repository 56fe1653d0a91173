import datetime as dt

from marketpulse.plans import marketing
from tests.conftest import assert_same_as_sql, duck_rows


def test_cap_and_blacklist_match_sql(spark, odd_dir):
    assert_same_as_sql(marketing.capped_ad_clicks(spark, odd_dir), odd_dir, marketing.CAPPED_AD_CLICKS_SQL)
    assert_same_as_sql(marketing.ad_click_blacklist(spark, odd_dir), odd_dir, marketing.AD_CLICK_BLACKLIST_SQL)
    assert_same_as_sql(marketing.province_click_fraud_daily(spark, odd_dir), odd_dir,
                       marketing.PROVINCE_CLICK_FRAUD_DAILY_SQL)


def test_province_windows_match_sql(spark, sf_small):
    assert_same_as_sql(marketing.province_ad_clicks(spark, sf_small), sf_small, marketing.PROVINCE_AD_CLICKS_SQL)


def test_channel_activity_matches_sql(spark, sf_small):
    assert_same_as_sql(marketing.channel_activity(spark, sf_small), sf_small, marketing.CHANNEL_ACTIVITY_SQL)


def test_channel_users_within_bound(spark, sf_mid):
    _, rows = duck_rows(sf_mid, """SELECT CAST(ts AS DATE), channel, behavior, count(DISTINCT user_id)
        FROM market_events WHERE channel IS NOT NULL AND behavior IS NOT NULL GROUP BY 1, 2, 3""")
    exact = {(d, c, b): x for d, c, b, x in rows}
    got = {(r.day, r.channel, r.behavior): r.users for r in marketing.channel_daily_users_approx(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _clicks(spark, rows):
    return spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, ts timestamp")


def test_cap_counts(spark):
    t0 = dt.datetime(2024, 3, 4, 1, tzinfo=dt.timezone.utc)
    rows = []
    for user, n in ((1, 100), (2, 101), (3, 150)):
        rows += [(user * 1000 + i, user, 9, "p", "c", t0 + dt.timedelta(seconds=i)) for i in range(n)]
    clicks = _clicks(spark, rows)
    passed = {r.user_id: r.n for r in marketing.cap_clicks(clicks).groupBy("user_id").count()
              .withColumnRenamed("count", "n").collect()}
    assert passed == {1: 100, 2: 100, 3: 100}
    warned = marketing.blacklist_warnings(clicks).collect()
    assert sorted(r.user_id for r in warned) == [2, 3]
    assert {r.seq for r in warned} == {2100, 3100}


def test_cap_day_boundary_at_utc8(spark):
    a = dt.datetime(2024, 3, 4, 15, 59, 59, tzinfo=dt.timezone.utc)
    b = dt.datetime(2024, 3, 4, 16, 0, 0, tzinfo=dt.timezone.utc)
    days = {r.seq: r.day for r in marketing.rank_clicks(_clicks(spark, [(1, 1, 1, "p", "c", a), (2, 1, 1, "p", "c", b)])).collect()}
    assert days[1] == dt.date(2024, 3, 4) and days[2] == dt.date(2024, 3, 5)
