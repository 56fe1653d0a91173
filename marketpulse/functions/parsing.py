"""Strict text-to-value conversions used by the ingest validators.

Spark's casts trim spaces and accept other spellings; these helpers accept
exactly the documented forms and give null for anything else, so a reject
reason can be attached without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timecols import col_of, millis_ts, seconds_ts

# Whole-text patterns.  \z anchors at the true end, so a trailing carriage
# return or newline does not pass.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
MINUS_INTEGER = r"^-?[0-9]+\z"
PLAIN_DECIMAL_2 = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DATE_TIME_DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TIME_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strict_long(text, pattern: str = SIGNED_INTEGER) -> Column:
    """64-bit integer from text matching ``pattern``; null otherwise or on overflow."""
    t = col_of(text)
    return F.when(t.rlike(pattern), t.try_cast("bigint"))


def strict_int(text, pattern: str = SIGNED_INTEGER) -> Column:
    """32-bit integer from text matching ``pattern``; null otherwise or on overflow."""
    t = col_of(text)
    return F.when(t.rlike(pattern), t.try_cast("int"))


def strict_decimal(text, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal with at most ``scale`` fraction digits; null otherwise or on overflow."""
    t = col_of(text)
    return F.when(t.rlike(PLAIN_DECIMAL_2), t.try_cast(f"decimal({precision},{scale})"))


def epoch_seconds_text(text) -> Column:
    """Timestamp from signed integer text of epoch seconds; null when invalid."""
    return seconds_ts(strict_long(text))


def epoch_millis_text(text) -> Column:
    """Timestamp from signed integer text of epoch milliseconds; null when invalid."""
    return millis_ts(strict_long(text))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failed check, or null when every check holds.

    Each check is ``(condition_that_must_hold, reason)``; a null condition fails.
    """
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(F.coalesce(cond, F.lit(False)), expr).otherwise(F.lit(reason))
    return expr
