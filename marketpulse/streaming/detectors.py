"""Streaming failed-login detectors as stateful processors.

* ``repeated``: arrival order.  No event time: each micro-batch's rows of a
  user are taken in ``seq`` order, and the remembered last event survives
  between batches, so late rows are never dropped.
* ``consecutive`` and ``bursts``: event-time order.  A user's rows wait in
  list state until the watermark passes them, then are released in
  (ts, seq) order to a small sequential state machine.  An open burst also
  sets a timer at its end, so it is reported once the watermark shows no
  event can still fall inside it.

The batch jobs in ``plans.security`` define the results; on input whose
rows are no later than the allowed disorder, these produce the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..plans.security import FAIL

EVENT = StructType([StructField("ts_ms", LongType()), StructField("seq", LongType()), StructField("fail", LongType())])
LAST = StructType([StructField("ts_ms", LongType()), StructField("seq", LongType()), StructField("fail", LongType())])
BURST = StructType([StructField("start", LongType()), StructField("last", LongType()), StructField("n", LongType())])

REPEATED_OUT = StructType([
    StructField("user_id", LongType()), StructField("first_fail_ts", TimestampType()),
    StructField("last_fail_ts", TimestampType()), StructField("seq", LongType()), StructField("msg", StringType())])
CONSECUTIVE_OUT = StructType([
    StructField("user_id", LongType()), StructField("first_fail_ts", TimestampType()),
    StructField("second_fail_ts", TimestampType()), StructField("first_seq", LongType()),
    StructField("second_seq", LongType()), StructField("msg", StringType())])
BURSTS_OUT = StructType([
    StructField("user_id", LongType()), StructField("first_fail_ts", TimestampType()),
    StructField("last_fail_ts", TimestampType()), StructField("fail_count", IntegerType()),
    StructField("msg", StringType())])

ADDRESS_OUT = StructType([
    StructField("ip", StringType()), StructField("first_fail_ts", TimestampType()),
    StructField("last_fail_ts", TimestampType()), StructField("fail_count", LongType()), StructField("users", LongType())])


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def _ts(ms: int):
    return pd.Timestamp(int(ms), unit="ms", tz="UTC")


def _events(rows) -> pd.DataFrame:
    """Time, arrival order and whether the login failed."""
    frame = pd.concat(list(rows))
    return pd.DataFrame({"ts_ms": [_ms(t) for t in frame["ts"]], "seq": frame["seq"].astype("int64"),
                         "fail": (frame["event_type"] == FAIL).astype("int64")})


def _failing_users(rows) -> pd.DataFrame:
    """Time, arrival order and user of failed logins."""
    frame = pd.concat(list(rows))
    return pd.DataFrame({"ts_ms": [_ms(t) for t in frame["ts"]], "seq": frame["seq"].astype("int64"),
                         "user": frame["user_id"].astype("int64")})


class RepeatedFailsProcessor(StatefulProcessor):
    """Arrival order: warn when a failure follows a failure less than ``within_ms`` later (signed)."""

    def __init__(self, within_ms: int = 2_000):
        self.within_ms = within_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", LAST)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events = _events(rows).sort_values("seq")
        last = self.last.get() if self.last.exists() else None
        out = []
        for ts_ms, seq, fail in events.itertuples(index=False):
            if fail and last is not None and last[2] and ts_ms - last[0] < self.within_ms:
                out.append({"user_id": int(key[0]), "first_fail_ts": _ts(last[0]), "last_fail_ts": _ts(ts_ms),
                            "seq": int(seq), "msg": "login fail 2 times in 2s"})
            last = (int(ts_ms), int(seq), int(fail))
        self.last.update(last)
        if out:
            yield pd.DataFrame(out)

    def close(self) -> None:
        pass


class _OrderedProcessor(StatefulProcessor):
    """Buffers a key's rows until the watermark passes them, then replays them in (ts, seq) order."""

    events = staticmethod(_events)

    def __init__(self, within_ms: int = 2_000):
        self.within_ms = within_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", EVENT)
        self.memo = handle.getValueState("memo", self.memo_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events = self.events(rows)
        self.buffer.appendList([tuple(int(v) for v in r) for r in events.itertuples(index=False)])
        for t in sorted(set(events["ts_ms"])):
            self.handle.registerTimer(int(t))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm = timerValues.getCurrentWatermarkInMs()
        held = list(self.buffer.get()) if self.buffer.exists() else []
        ready = sorted(r for r in held if r[0] < wm)
        rest = [r for r in held if r[0] >= wm]
        memo = self.memo.get() if self.memo.exists() else None
        out, memo = self.replay(key[0], ready, memo, wm)
        if rest:
            self.buffer.put(rest)
        else:
            self.buffer.clear()
        if memo is None:
            self.memo.clear()
        else:
            self.memo.update(memo)
        if out:
            yield pd.DataFrame(out)

    def close(self) -> None:
        pass


class ConsecutiveFailsProcessor(_OrderedProcessor):
    """Event-time order: a failure whose next event is a failure less than ``within_ms`` later."""

    memo_schema = LAST

    def replay(self, user, ready, memo, wm):
        out, last = [], memo
        for ts_ms, seq, fail in ready:
            if fail and last is not None and last[2] and ts_ms - last[0] < self.within_ms:
                out.append({"user_id": user, "first_fail_ts": _ts(last[0]), "second_fail_ts": _ts(ts_ms),
                            "first_seq": int(last[1]), "second_seq": int(seq), "msg": "login fail"})
            last = (ts_ms, seq, fail)
        return out, last


class FailBurstsProcessor(_OrderedProcessor):
    """Event-time order: bursts of failures within ``within_ms`` of the first, not cancelled."""

    memo_schema = BURST

    def __init__(self, within_ms: int = 2_000, min_fails: int = 2):
        super().__init__(within_ms)
        self.min_fails = min_fails

    def _emit(self, out, user, burst):
        if burst is not None and burst[2] >= self.min_fails:
            out.append({"user_id": user, "first_fail_ts": _ts(burst[0]), "last_fail_ts": _ts(burst[1]),
                        "fail_count": int(burst[2]), "msg": f"login fail in 2s for {int(burst[2])} times."})

    def replay(self, user, ready, memo, wm):
        out, burst = [], memo
        for ts_ms, _seq, fail in ready:
            if burst is not None and ts_ms <= burst[0] + self.within_ms:
                burst = (burst[0], ts_ms, burst[2] + 1) if fail else None
                continue
            self._emit(out, user, burst)
            burst = None
            if fail:
                burst = (ts_ms, ts_ms, 1)
                self.handle.registerTimer(ts_ms + self.within_ms)
        if burst is not None and burst[0] + self.within_ms < wm:
            self._emit(out, user, burst)
            burst = None
        return out, burst


def _logins(events: DataFrame) -> DataFrame:
    return events.select("user_id", "seq", "event_type", "ts")


def repeated_fails_stream(events: DataFrame, within_ms: int = 2_000) -> DataFrame:
    return _logins(events).groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=RepeatedFailsProcessor(within_ms), outputStructType=REPEATED_OUT,
        outputMode="Append", timeMode="None")


def consecutive_fails_stream(events: DataFrame, within_ms: int = 2_000, delay: str = "3 seconds") -> DataFrame:
    return _logins(events).withWatermark("ts", delay).groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=ConsecutiveFailsProcessor(within_ms), outputStructType=CONSECUTIVE_OUT,
        outputMode="Append", timeMode="EventTime")


def fail_bursts_stream(events: DataFrame, within_ms: int = 2_000, delay: str = "3 seconds",
                       min_fails: int = 2) -> DataFrame:
    return _logins(events).withWatermark("ts", delay).groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=FailBurstsProcessor(within_ms, min_fails), outputStructType=BURSTS_OUT,
        outputMode="Append", timeMode="EventTime")


class AddressBurstsProcessor(_OrderedProcessor):
    """Event-time order: failures of one address within ``within_ms`` of the first, naming several users."""

    events = staticmethod(_failing_users)
    memo_schema = StructType([*BURST.fields, StructField("users", ArrayType(LongType()))])

    def __init__(self, within_ms: int = 2_000, min_users: int = 2):
        super().__init__(within_ms)
        self.min_users = min_users

    def _emit(self, out, ip, burst):
        if len(burst[3]) >= self.min_users:
            out.append({"ip": ip, "first_fail_ts": _ts(burst[0]), "last_fail_ts": _ts(burst[1]),
                        "fail_count": burst[2], "users": len(burst[3])})

    def replay(self, ip, ready, memo, wm):
        out, burst = [], memo
        for ts_ms, _seq, user in ready:
            if burst is not None and ts_ms <= burst[0] + self.within_ms:
                burst = (burst[0], ts_ms, burst[2] + 1, sorted({*burst[3], user}))
                continue
            if burst is not None:
                self._emit(out, ip, burst)
            burst = (ts_ms, ts_ms, 1, [user])
            self.handle.registerTimer(ts_ms + self.within_ms + 1)
        if burst is not None and burst[0] + self.within_ms < wm:
            self._emit(out, ip, burst)
            burst = None
        return out, burst


def address_bursts_stream(events: DataFrame, within_ms: int = 2_000, delay: str = "3 seconds",
                          min_users: int = 2) -> DataFrame:
    """Bursts of failed logins per source address, as ``plans.security.address_bursts`` finds them."""
    fails = events.where(F.col("event_type") == FAIL).select("ip", "user_id", "seq", "event_type", "ts")
    return fails.withWatermark("ts", delay).groupBy("ip").transformWithStateInPandas(
        statefulProcessor=AddressBurstsProcessor(within_ms, min_users), outputStructType=ADDRESS_OUT,
        outputMode="Append", timeMode="EventTime")
