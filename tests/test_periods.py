"""Periods against a row-by-row walk, and the jobs built on them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketpulse.operators.periods import periods
from marketpulse.plans import security
from marketpulse.sources.tables import read_table
from marketpulse.streaming.io import KeyedTable

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def walked(rows):
    """The definition, one row after the other: ``{(seq, opened_by, role)}``."""
    found, open_periods = set(), {}
    for key, seq, kind, clock, until in sorted(rows, key=lambda r: r[1]):
        period = open_periods.get(key)
        if period and clock < period[1]:
            found.add((seq, period[2], "joins" if kind == period[0] else "ends"))
            if kind != period[0]:
                del open_periods[key]
        elif until is not None:
            open_periods[key] = (kind, until, seq)
            found.add((seq, seq, "opens"))
        else:
            open_periods.pop(key, None)
    return found


def cut(df, width, carried=None):
    return periods(df, ["key"], ["seq"], "seq", F.col("kind"), F.col("clock"), F.col("until"),
                   F.floor(F.col("seq") / width), carried=carried)


@pytest.mark.parametrize("seed", range(4))
def test_periods_match_a_plain_walk(spark, seed):
    rnd = random.Random(seed)
    clock, rows = 0, []
    for seq in range(400):
        clock += rnd.choice([0, 0, 1, 2, 9])
        opens = rnd.random() < (1.0 if seed % 2 else 0.7)
        rows.append((rnd.choice("aaab"), seq, rnd.randrange(2), clock, clock + rnd.choice([0, 5, 12]) if opens else None))
    df = spark.createDataFrame(rows, "key string, seq long, kind int, clock long, until long").repartition(3)
    expected = walked(rows)
    for width in (7, 1000):
        assert {(r.seq, r.opened_by, r.role) for r in cut(df, width)[0].collect()} == expected
    first, still_open = cut(df.where("seq < 203"), 16)
    second, _ = cut(df.where("seq >= 203"), 16, carried=still_open)
    assert {(r.seq, r.opened_by, r.role) for r in first.union(second).collect()} == expected


def test_one_key_over_many_blocks(spark):
    # Made up: one account fails every second for four hours.
    df = spark.range(4 * 3600).select(
        F.lit(7).cast("long").alias("user_id"), F.lit("10.0.0.1").alias("ip"), F.lit("fail").alias("event_type"),
        F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") + 1_709_510_400).alias("ts"))
    bursts = security.fail_bursts(df)
    assert bursts.count() == 4800 and bursts.where("fail_count != 3").count() == 0


def test_keyed_table_reads_few_folders_however_long_it_runs(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], snapshot_every=8)
    for batch in range(50):
        table.write_batch(spark.createDataFrame([(batch % 5, batch), (100 + batch, batch)], "k int, v int").coalesce(1), batch)
        snapshot, after = table.folders(spark)
        assert len(after) < 8 and (snapshot is None) == (batch < 7)
    got = {r.k: r.v for r in table.read(spark).collect()}
    assert got == {**{100 + b: b for b in range(50)}, **{k: 45 + k for k in range(5)}}
    assert {r.v for r in table.read(spark, before=20).where("k < 5").collect()} == {15, 16, 17, 18, 19}
