"""Sums of numpy arrays that many tasks produce, without gathering them in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.session import brief_shuffles

SLICE_SCHEMA = "slice int, salt int, data binary"
_SALTS = 32


def in_slices(total: np.ndarray, slices: int) -> Iterator[pa.RecordBatch]:
    """A task's array as rows of SLICE_SCHEMA."""
    salt = int(np.random.default_rng().integers(_SALTS))
    parts = np.array_split(total.ravel(), slices)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(slices), pa.int32()), pa.array([salt] * slices, pa.int32()),
         pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "salt", "data"])


def summed(rows: DataFrame, dtype: type, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all tasks, added up in two levels; only one array of ``shape`` reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, salt, data in zip(*(c.to_pylist() for c in batch.columns)):
                values = np.frombuffer(data, dtype)
                totals[part, salt] = totals[part, salt] + values if (part, salt) in totals else values
        if totals:
            keys = list(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([totals[k].tobytes() for k in keys], pa.binary())], ["slice", "salt", "data"])

    partial = rows.repartition("slice", "salt").mapInArrow(add, SLICE_SCHEMA)
    with brief_shuffles(rows.sparkSession):
        final = partial.withColumn("salt", F.lit(0)).repartition("slice").mapInArrow(add, SLICE_SCHEMA)
        parts = {r["slice"]: np.frombuffer(r["data"], dtype) for r in final.collect()}
    if not parts:
        return np.zeros(shape, dtype)
    return np.concatenate([parts[k] for k in sorted(parts)]).reshape(shape)
