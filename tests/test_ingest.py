import pytest
from pyspark.sql import functions as F

from marketpulse.plans import ingest
from marketpulse.sources import changelog
from marketpulse.sources.access_log import ingest_access_log, only_pages
from marketpulse.sources.lines import ingest_feed
from marketpulse.sources.tables import read_table
from tests.conftest import assert_same_as_sql

CASES = [
    (ingest.ingest_behavior_lines, ingest.INGEST_BEHAVIOR_LINES_SQL),
    (ingest.ingest_ad_click_lines, ingest.INGEST_AD_CLICK_LINES_SQL),
    (ingest.ingest_login_lines, ingest.INGEST_LOGIN_LINES_SQL),
    (ingest.ingest_order_lines, ingest.INGEST_ORDER_LINES_SQL),
    (ingest.ingest_receipt_lines, ingest.INGEST_RECEIPT_LINES_SQL),
    (ingest.ingest_marketing_lines, ingest.INGEST_MARKETING_LINES_SQL),
    (ingest.parse_access_log, ingest.PARSE_ACCESS_LOG_SQL),
    (ingest.ingest_user_changes, ingest.INGEST_USER_CHANGES_SQL),
    (ingest.user_changes_all_rows, ingest.USER_CHANGES_ALL_ROWS_SQL),
    (ingest.ingest_trade_changes, ingest.INGEST_TRADE_CHANGES_SQL),
    (ingest.trade_changes_all_rows, ingest.TRADE_CHANGES_ALL_ROWS_SQL),
    (ingest.ingest_rejects_summary, ingest.INGEST_REJECTS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_sql(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), odd_dir, sql)


def test_bad_lines_are_quarantined(spark):
    # Made-up lines: good, short, space before a number, carriage return, letter in id, semicolons.
    rows = [(0, "behavior", "7,1001,12,pv,1700000000"), (1, "behavior", "7,1001,12,pv"),
            (2, "behavior", "7, 1001,12,pv,1700000000"), (3, "behavior", "7,1001,12,pv,1700000000\r"),
            (4, "behavior", "x7,1001,12,pv,1700000000"), (5, "behavior", "7;1001;12;pv;1700000000"),
            (6, "behavior", "+7,1001,12,,1700000000,extra"), (7, "behavior", "7,1001,99999999999,pv,1")]
    lines = spark.createDataFrame(rows, "offset long, source string, line string")
    good, bad = ingest_feed(lines, "behavior")
    assert sorted(r.offset for r in good.collect()) == [0, 6]
    assert sorted(r.offset for r in bad.collect()) == [1, 2, 3, 4, 5, 7]
    assert good.where("offset = 6").first().behavior == ""
    strict = ingest_feed(lines, "behavior", on_error="fail")[0]
    for run in (strict.collect, strict.count, strict.groupBy("behavior").count().collect):
        with pytest.raises(Exception, match="rejected input"):
            run()
    assert ingest_feed(lines.where("offset = 0"), "behavior", on_error="fail")[0].count() == 1


def test_order_lines_keep_empty_tx_id(spark):
    lines = spark.createDataFrame([(0, "order", "1,create,,1700000000")], "offset long, source string, line string")
    row = ingest_feed(lines, "order")[0].first()
    assert row.tx_id == "" and row.event_type == "create"


def test_access_log_rules(spark):
    # Made-up access lines.
    rows = [(0, "192.0.2.1 - - 14/11/2023:22:13:20 +0000 GET /home"),
            (1, "192.0.2.1 - - 31/02/2024:25:61:00 +0000 GET /home"),
            (2, "192.0.2.1 -  - 14/11/2023:22:13:20 +0000 GET /home"),
            (3, "192.0.2.1 7 - 14/11/2023:22:13:20 +0000 GET /a.css?v=1 junk"),
            (4, "192.0.2.1 7 - 14/11/2023:22:13:20 +0000 GET"),
            (5, "192.0.2.1 7 - 14/11/2023:22:13:20 +0000 GET /x   ")]
    good, bad = ingest_access_log(spark.createDataFrame(rows, "offset long, line string"))
    assert sorted(r.offset for r in good.collect()) == [0, 3, 5]
    assert sorted(r.offset for r in bad.collect()) == [1, 2, 4]


def test_static_suffixes(spark):
    urls = ["/a.css", "/f.ico", "/a.css?v=1", "/A.JS", "/a.json", "/js", "/b.js"]
    df = spark.createDataFrame([("GET", u) for u in urls] + [("get", "/home")], "method string, url string")
    assert sorted(r.url for r in only_pages(df).collect()) == sorted(["/a.css?v=1", "/A.JS", "/a.json", "/js"])


def test_change_messages(spark):
    # Made-up change-log messages.
    msgs = [(0, '{"type":"INSERT","data":[{"id":"1","city":"sh"},{"id":"2","city":"bj"}]}'),
            (1, '{"type":"UPDATE","data":[]}'), (2, '{"type":"INSERT","data":'), (3, '[1]'),
            (4, '{"type":"INSERT","data":["x",{"id":3}]}')]
    df = spark.createDataFrame(msgs, "offset long, value string")
    good, bad = changelog.ingest_user_changes(df)
    assert [r.offset for r in good.collect()] == [0]
    assert sorted(r.offset for r in bad.collect()) == [1, 2, 3, 4]
    rows, _ = changelog.user_change_rows(df)
    assert sorted((r.offset, r.pos, r.id) for r in rows.collect()) == [(0, 0, "1"), (0, 1, "2"), (4, 1, "3")]
    with pytest.raises(Exception):
        changelog.ingest_user_changes(df, on_error="fail")[0].collect()


def test_trade_conversion(spark):
    base = '"id":"1","order_id":"10","buy_count":%s,"p_id":"p","total_price":%s,"create_time":"%s","user_id":"7"'
    msgs = [(0, '{"type":"INSERT","data":[{' + base % ('"2"', '"19.90"', "2023-11-15 06:13:20") + '}]}'),
            (1, '{"type":"INSERT","data":[{' + base % ('3', '"N/A"', "2023-11-15 06:13:20") + '}]}'),
            (2, '{"type":"INSERT","data":[{' + base % ('3', '"1.5"', "2023/11/15 06:13:20") + '}]}'),
            (3, '{"type":"INSERT","data":[{' + base % ('3', '"1.5"', "2023-11-15 06:13:20") + '}]}')]
    good, bad = changelog.ingest_trade_changes(spark.createDataFrame(msgs, "offset long, value string"))
    got = {r.offset: r for r in good.collect()}
    assert sorted(got) == [0, 3]
    assert str(got[0].total_price) == "19.90" and got[3].buy_count == 3
    ts = good.where("offset = 0").select(F.unix_seconds("ts").alias("s")).first().s
    assert ts == 1700000000  # 2023-11-15 06:13:20 at UTC+8
    assert sorted(r.offset for r in bad.collect()) == [1, 2]


def test_change_log_values_keep_their_text(spark):
    # Made-up trades whose prices are written as bare numbers or text.
    prices = ["1.50", "1.500", "1e2", "10000000.5", "12345678901234.56", '"19.90"', "-3", "007"]
    row = ('{"type":"INSERT","data":[{"id":1,"order_id":"2","buy_count":1,"p_id":"a 1.50 \\" 2","total_price":%s,'
           '"create_time":"2024-03-04 08:00:00","user_id":3,"order_status":null}]}')
    messages = spark.createDataFrame([(i, row % p) for i, p in enumerate(prices)], "offset long, value string")
    good, bad = changelog.ingest_trade_changes(messages)
    assert {r.offset: str(r.total_price) for r in good.collect()} == {
        0: "1.50", 3: "10000000.50", 4: "12345678901234.56", 5: "19.90", 6: "-3.00"}
    assert {r.p_id for r in good.collect()} == {'a 1.50 " 2'}
    assert sorted(r.offset for r in bad.collect()) == [1, 2, 7]
    texts = changelog.change_elements(messages, changelog.TRADE_FIELDS).collect()
    assert [r.total_price for r in sorted(texts, key=lambda r: r.offset)][:5] == prices[:5]


def test_change_log_rows_must_be_objects(spark):
    # Made-up messages: a row, a text that holds a row, junk after the message, two messages, a text.
    values = ['{"type":"INSERT","data":[{"id":"1"}]}', '{"type":"INSERT","data":["{\\"id\\":\\"1\\"}",{"id":"2"}]}',
              '{"type":"INSERT","data":[{"id":"1"}]} xyz', '{"data":[{"id":"1"}]},{"data":[]}', '"text"']
    messages = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
    good, bad = changelog.ingest_user_changes(messages)
    assert [r.offset for r in good.collect()] == [0]
    assert sorted(r.offset for r in bad.collect()) == [1, 2, 3, 4]
    assert sorted((r.offset, r.pos, r.id) for r in changelog.user_change_rows(messages)[0].collect()) == [(0, 0, "1"), (1, 1, "2")]


def test_quarantine_holds_every_reject_once(spark, odd_dir):
    held = ingest.ingest_quarantine(spark, odd_dir)
    counts = {r["feed"]: r["n"] for r in held.groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()}
    summary = {r.feed: r.rejected for r in ingest.ingest_rejects_summary(spark, odd_dir).collect()}
    assert counts == {k: v for k, v in summary.items() if v}
    assert held.where("reason IS NULL").count() == 0
    raw = read_table(spark, odd_dir, "log_lines").select("offset", F.col("line").alias("value"))
    assert held.where("origin = 'log_lines'").select("offset", "value").exceptAll(raw).count() == 0


@pytest.mark.parametrize("line,mended,recovered", [
    ("1;2;3;pv;1709511227\r\r", "1,2,3,pv,1709511227", True), (" 1 ,2, 3,pv,1709511227", "1,2,3,pv,1709511227", True),
    ("1,2,3,pv;9,1709511227x", "1,2,3,pv;9,1709511227x", False), ("\r", "", False), (None, "", False)])
def test_replay_mends_known_faults_only(spark, tmp_path, line, mended, recovered):
    # Made-up lines with the formatting faults that a replay repairs.
    rows = [(1, "behavior", line), (2, "behavior", "1,2,3,pv,1709511227"), (3, "nowhere", "1,2,3,pv,1709511227")]
    spark.createDataFrame(rows, "offset long, source string, line string").write.parquet(str(tmp_path / "log_lines.parquet"))
    got = {r.offset: (r.mended, r.recovered) for r in ingest.quarantine_replay(spark, str(tmp_path)).collect()}
    assert got == {1: (mended, recovered), 3: ("1,2,3,pv,1709511227", False)}
