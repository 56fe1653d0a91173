"""Sets of hashes that reach every task at one fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.session import brief_shuffles

#: 4 MB a filter.
FILTER_BITS = 25


class Filter:
    """A fixed-size set of hashes: ``in`` may be wrong for absent ones, never for present ones."""

    def __init__(self, hashes: DataFrame):
        cell = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - FILTER_BITS)
        with brief_shuffles(hashes.sparkSession):
            rows = hashes.groupBy(F.shiftright(cell, 15).alias("part")).agg(
                F.bitmap_construct_agg(cell.bitwiseAND(F.lit(32767))).alias("bits")).collect()
        bits = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
        for row in rows:
            bits[row.part] = np.frombuffer(row.bits, np.uint8)
        self.empty = not rows
        self.bits = hashes.sparkSession.sparkContext.broadcast(bits.ravel())

    def has(self, hashes: np.ndarray) -> np.ndarray:
        cell = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (self.bits.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0
