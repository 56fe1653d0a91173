import datetime as dt

import pytest

from marketpulse.plans import security
from tests.conftest import assert_same_as_sql

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,sql", [
    (security.consecutive_login_fails, security.CONSECUTIVE_LOGIN_FAILS_SQL),
    (security.repeated_login_fails, security.REPEATED_LOGIN_FAILS_SQL),
    (security.login_fail_bursts, security.LOGIN_FAIL_BURSTS_SQL),
    (security.daily_login_alerts, security.DAILY_LOGIN_ALERTS_SQL),
], ids=["consecutive", "repeated", "bursts", "daily"])
def test_detectors_match_sql(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), odd_dir, sql)


def _logins(spark, rows):
    """rows: (seq, seconds, event_type) for user 7."""
    data = [(seq, 7, "10.0.0.1", kind, T0 + dt.timedelta(seconds=s)) for seq, s, kind in rows]
    return spark.createDataFrame(data, "seq long, user_id long, ip string, event_type string, ts timestamp")


def _secs(ts):
    return int((ts - T0.replace(tzinfo=None)).total_seconds())


def test_bursts_boundaries(spark):
    out = security.fail_bursts(_logins(spark, [(1, 0, "fail"), (2, 2, "fail"), (3, 3, "fail"), (4, 4, "fail")])).collect()
    assert sorted((_secs(r.first_fail_ts), _secs(r.last_fail_ts), r.fail_count) for r in out) == [(0, 2, 2), (3, 4, 2)]
    assert security.fail_bursts(_logins(spark, [(1, 0, "fail"), (2, 1, "fail"), (3, 2, "success")])).count() == 0
    assert security.fail_bursts(_logins(spark, [(1, 0, "fail"), (2, 1, "fail"), (3, 3, "success")])).count() == 1


def test_repeated_signed_gap(spark):
    df = _logins(spark, [(1, 100, "fail"), (2, 10, "fail")])
    assert security.repeated_fails(df).count() == 1
    assert security.consecutive_fails(df).count() == 0


def test_consecutive_rules(spark):
    assert security.consecutive_fails(_logins(spark, [(1, 0, "fail"), (2, 2, "fail")])).count() == 0
    assert security.consecutive_fails(_logins(spark, [(1, 0, "fail"), (2, 0, "success"), (3, 1, "fail")])).count() == 0
    assert security.consecutive_fails(_logins(spark, [(1, 0, "fail"), (2, 1, "fail"), (3, 1, "fail")])).count() == 2


def test_neighbours_cross_bucket_borders(spark):
    # Failures one second apart straddling an hour border still pair up.
    rows = [(1, 3599, "fail"), (2, 3600, "fail"), (3, 7300, None)]
    assert security.consecutive_fails(_logins(spark, rows)).count() == 1
    assert security.fail_bursts(_logins(spark, rows)).count() == 1
