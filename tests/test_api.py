import datetime as dt
from decimal import Decimal

from marketpulse import api

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def test_operators_compose_on_dataframes(spark):
    # Made-up trade changes: two inserts, an update that must not count.
    trades = spark.createDataFrame(
        [(1, "INSERT", Decimal("1.50"), T0), (2, "UPDATE", Decimal("9.00"), T0), (3, "INSERT", Decimal("2.25"),
                                                                                 T0 + dt.timedelta(seconds=12))],
        "offset long, dml_type string, total_price decimal(18,2), ts timestamp")
    assert [str(r.gmv) for r in api.gmv_running(trades).orderBy("offset").collect()] == ["1.50", "3.75"]
    assert sorted(str(r.gmv) for r in api.windowed_gmv(trades).collect()) == ["1.50", "2.25"]

    users = spark.createDataFrame([(1, "INSERT", "sh"), (2, "INSERT", "bj"), (3, "DELETE", "bj"), (4, "INSERT", "bj")],
                                  "offset long, dml_type string, city string")
    assert [r.cnt for r in api.registrations_running(users).orderBy("offset").collect()] == [1, 1, 2]

    requests = spark.createDataFrame(
        [(0, "c", "-", T0, "GET", "/a"), (1, "c", "-", T0, "GET", "/a.css"), (2, "c", "-", T0, "POST", "/a")],
        "offset long, client string, user_id string, ts timestamp, method string, url string")
    counts = api.page_counts(requests)
    assert counts.count() == 60 and {r.url for r in counts.collect()} == {"/a"}
    ranked = api.rank_pages(api.counted_requests(requests))
    assert ranked.count() == 60 and api.late_requests(api.counted_requests(requests)).count() == 0

    events = spark.createDataFrame([("u", None, "weibo", T0), ("u", "uninstall", "weibo", T0)],
                                   "user_id string, behavior string, channel string, ts timestamp")
    by_channel = api.channel_counts(events, size="1 minute")
    assert by_channel.count() == 12 and by_channel.where("behavior IS NULL").count() == 12
