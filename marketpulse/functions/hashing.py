"""The visitor hash used by the bitmap visitor counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timecols import col_of


def visitor_hash(user_id, bits: int = 29, multiplier: int = 12) -> Column:
    """``h = (h * 12 + code) mod 2**bits`` over the characters of the id's decimal text.

    Reducing at every step keeps the value small, so it never overflows.
    Id 543462 gives 14362682 with the defaults.
    """
    modulus = 1 << bits
    chars = F.split(col_of(user_id).cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * F.lit(multiplier) + F.ascii(c).cast("bigint"), F.lit(modulus)),
    )
