import datetime as dt
import random
from collections import Counter, defaultdict
from marketpulse.plans import pages
from tests.conftest import assert_same_as_sql, duck_rows, normalized_rows


def test_page_counts_match_sql(spark, sf_small):
    assert_same_as_sql(pages.page_request_counts(spark, sf_small), sf_small, pages.PAGE_REQUEST_COUNTS_SQL)


def test_hot_pages_match_sql(spark, odd_dir):
    assert_same_as_sql(pages.hot_pages(spark, odd_dir), odd_dir, pages.HOT_PAGES_SQL)


def test_late_rows_match_sql(spark, sf_mid):
    assert_same_as_sql(pages.late_access_rows(spark, sf_mid), sf_mid, pages.LATE_ACCESS_ROWS_SQL)


def test_report_format(spark, sf_small):
    r = pages.hot_pages_report(spark, sf_small).orderBy("window_end").first()
    assert r.report.startswith("窗口结束时间：")
    assert "NO1: \t页面URL = " in r.report and r.report.endswith("\n" + "=" * 34 + "\n\n")


def test_daily_visitors_within_bound(spark, sf_small):
    sql = pages._PARSED + """
    SELECT CAST(ts AS DATE) AS day, url, count(DISTINCT client) AS x FROM k GROUP BY 1, 2"""
    _, rows = duck_rows(sf_small, sql)
    exact = {(d, u): x for d, u, x in rows}
    got = {(r.day, r.url): r.clients for r in pages.daily_url_visitors_approx(spark, sf_small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _access(spark, rows):
    # Made-up requests: (offset, seconds since an aligned origin, url).
    t0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    lines = [(o, f"10.0.0.1 - - {(t0 + dt.timedelta(seconds=s)).strftime('%d/%m/%Y:%H:%M:%S')} +0000 GET {u}")
             for o, s, u in rows]
    return spark.createDataFrame(lines, "offset long, line string")


def test_late_boundary(spark, tmp_path):
    # A row at 0 arriving after one at 360 counts only in its last window; after 361 it is late.
    for later, expect_late in ((360, False), (361, True)):
        folder = tmp_path / f"case{later}"
        folder.mkdir()
        _access(spark, [(0, later, "/b"), (1, 0, "/a")]).write.parquet(str(folder / "access_log.parquet"))
        late = pages.late_access_rows(spark, str(folder)).collect()
        assert (len(late) == 1) == expect_late
        if not expect_late:
            a = [r for r in pages.hot_pages(spark, str(folder)).collect() if r.url == "/a"]
            assert len(a) == 1 and a[0].window_end == dt.datetime(2024, 3, 4, 0, 5)


def test_last_revision_equals_hot_pages(spark, sf_mid):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rev = pages.hot_pages_revisions(spark, sf_mid)
    last = rev.withColumn("_m", F.max("revision").over(Window.partitionBy("window_end"))).where("revision = _m")
    got = last.select("window_end", "rank", "url", "cnt")
    assert normalized_rows(got.collect()) == normalized_rows(pages.hot_pages(spark, sf_mid).collect())
    assert rev.where("revision > 0").count() > 0


def test_revision_on_late_row(spark, tmp_path):
    # Made-up requests: /a at 0 and /b at 1 on time; the watermark then passes
    # the first windows; a late /b at 2 re-issues every window it still counts in.
    rows = [(0, 0, "/a"), (1, 1, "/b"), (2, 30, "/c"), (3, 2, "/b")]
    _access(spark, rows).write.parquet(str(tmp_path / "access_log.parquet"))
    rev = pages.hot_pages_revisions(spark, str(tmp_path)).collect()
    first_window = dt.datetime(2024, 3, 4, 0, 0, 5)
    issues = sorted((r.revision, r.rank, r.url, r.cnt) for r in rev if r.window_end == first_window)
    assert issues == [(0, 1, "/a", 1), (0, 2, "/b", 1), (1, 1, "/b", 2), (1, 2, "/a", 1)]


def test_revisions_of_many_late_rows(spark, tmp_path):
    rng = random.Random(3)
    # Made-up requests, a third of them up to 90 seconds behind.
    rows = [(i, max(0, i // 4 - (rng.randrange(90) if i % 3 == 0 else 0)), f"/p{rng.randrange(6)}") for i in range(1200)]
    _access(spark, rows).write.parquet(str(tmp_path / "access_log.parquet"))
    got = pages.hot_pages_revisions(spark, str(tmp_path))
    start = int(dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc).timestamp())
    counts, late, expected, newest = defaultdict(Counter), defaultdict(list), [], None
    for offset, second, url in rows:
        for end in range(second // 5 * 5 + 5, second // 5 * 5 + 305, 5):
            behind = -1 if newest is None else newest - 1 - end + 0.001
            if behind < 0:
                counts[end][url] += 1
            elif behind < 60:
                late[end].append((offset, url))
        newest = second if newest is None else max(newest, second)
    for end in counts.keys() | late.keys():
        for revision, (offset, url) in enumerate([(None, None), *late[end]]):
            if url:
                counts[end][url] += 1
            top = sorted((-c, u) for u, c in counts[end].items())[:3]
            expected += [(start + end, revision, offset, i, u, -c) for i, (c, u) in enumerate(top, 1)]
    found = got.selectExpr("unix_seconds(window_end)", "revision", "trigger_offset", "rank", "url", "cnt").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    # No window's late rows are gathered in one value.
    assert "collect_list" not in got._jdf.queryExecution().toString()


def test_report_matches_sql(spark, sf_small):
    assert_same_as_sql(pages.hot_pages_report(spark, sf_small), sf_small, pages.HOT_PAGES_REPORT_SQL)
