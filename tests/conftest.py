"""Shared fixtures: one local session, the test-table folders, and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from marketpulse.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("marketpulse-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.driver.memory": "4g",
                                  "spark.sql.execution.arrow.pyspark.enabled": "true"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_as_sql(df, data_dir: str, sql: str):
    """The DataFrame holds exactly the multiset of rows the SQL returns, column by column."""
    cols, expected = duck_rows(data_dir, sql)
    got = df.select(*cols).collect()
    a, b = normalized_rows(got), normalized_rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        missing = [r for r in b if r not in sa][:5]
        extra = [r for r in a if r not in sb][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
