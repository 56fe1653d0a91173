"""Row selection that keeps expensive parses evaluated once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, cond: Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, projected to ``columns``.

    A plain filter on a condition derived from parsed columns is pushed
    below the projections that parse, and the parse is then inlined into
    the filter and repeated for every check.  Emitting the kept row from a
    generator (``inline`` of a zero- or one-element array) keeps the parse
    in its own projection, evaluated once per input row.
    """
    keep = F.when(F.coalesce(cond, F.lit(False)), F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(keep))
