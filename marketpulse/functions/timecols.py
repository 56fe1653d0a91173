"""Time arithmetic on microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Spark's timestamp range, 0001-01-01 00:00:00 to 9999-12-31 23:59:59 UTC, in epoch seconds.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_micros(text: str) -> int:
    """Microseconds in a duration such as ``"5 minutes"`` or ``"1 hour"``."""
    units = {
        "microsecond": 1, "millisecond": 1_000, "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND, "hour": 3_600 * MICROS_PER_SECOND, "day": MICROS_PER_DAY,
    }
    parts = text.split()
    if len(parts) % 2:
        raise ValueError(f"bad duration {text!r}")
    total = 0
    for amount, unit in zip(parts[::2], parts[1::2]):
        unit = unit.lower().rstrip("s")
        if unit not in units:
            raise ValueError(f"bad duration unit in {text!r}")
        total += int(amount) * units[unit]
    return total


def offset_micros(tz: str) -> int:
    """Microseconds of a fixed offset written ``+08:00``, ``-05:30`` or ``UTC``."""
    if tz.upper() in ("UTC", "Z", "+00:00"):
        return 0
    sign = -1 if tz[0] == "-" else 1
    hours, _, minutes = tz.lstrip("+-").partition(":")
    return sign * (int(hours) * 3_600 + int(minutes or 0) * 60) * MICROS_PER_SECOND


def micros(ts) -> Column:
    return F.unix_micros(col_of(ts))


def from_micros(us) -> Column:
    return F.timestamp_micros(col_of(us))


def day_at(ts, tz: str = "UTC") -> Column:
    """Calendar date of an instant at a fixed offset (``"+08:00"``), as a DATE."""
    shifted = micros(ts) + F.lit(offset_micros(tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_wallclock(ts) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts).cast("timestamp_ntz"))


def utc_text(ts, pattern: str = "yyyy-MM-dd HH:mm:ss.S") -> Column:
    """Render an instant as UTC wall-clock text whatever the session zone."""
    return F.date_format(utc_wallclock(ts), pattern)


def parse_at_offset(text, pattern: str, tz: str = "+00:00") -> Column:
    """Parse local date-time text at a fixed offset; text that does not fit gives null."""
    return F.try_to_timestamp(F.concat(col_of(text), F.lit(" " + tz)), F.lit(pattern + " XXX"))


def seconds_ts(epoch_seconds) -> Column:
    """Epoch seconds to a timestamp; out-of-range values give null instead of failing."""
    s = col_of(epoch_seconds)
    ok = s.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    return F.when(ok, F.timestamp_seconds(s))


def millis_ts(epoch_millis) -> Column:
    """Epoch milliseconds to a timestamp; out-of-range values give null."""
    s = col_of(epoch_millis)
    ok = s.between(MIN_EPOCH_SECOND * 1000, MAX_EPOCH_SECOND * 1000 + 999)
    return F.when(ok, F.timestamp_millis(s))
