"""Periods that one event opens and later events join, end or outlast.

Each key's rows are taken in order.  Every row has a ``kind``, a ``clock`` that never
falls along the order, and, if it may open a period, the clock value ``until`` at which
that period expires:

* no period open: a row with an ``until`` opens one; other rows do nothing;
* clock below ``until``: a row of the opener's kind joins, any other kind ends the period;
* clock at or past ``until``: the period has expired, and the row is handled afresh.

Where a period starts depends on where the one before it ended, so a plain window function
would walk each key in one task.  Instead every key is cut into blocks.  One pass works out,
for each block, which period is open at its end for every period that may be open at its
start; a second walks this table of blocks, one small row each; the last one handles the rows
of every block from its now known start.  A key that holds most of the rows is spread over as
many tasks as it has blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENS, JOINS, ENDS = "opens", "joins", "ends"
FOREVER = (1 << 63) - 1
# The entry that stands for "no period open" among the kinds of a block's steps.
IDLE = -1
STEPS = "array<struct<kind:int,upto:bigint,to_kind:int,to_until:bigint,to_id:bigint>>"


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list]]:
    """Rows of consecutive equal leading columns, collected over batch borders."""
    current, rows = None, []
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            key = row[:keys]
            if key != current:
                if rows:
                    yield current, rows
                current, rows = key, []
            rows.append(row[keys:])
    if rows:
        yield current, rows


def block_steps(kinds: Sequence[int], clocks: Sequence[int], untils: Sequence, ids: Sequence[int],
                opening: Sequence[int] = (0, 1)) -> list[dict]:
    """What a block makes of every period that may be open at its start.

    A step reads: an open period of ``kind`` with ``until <= upto`` leaves the period ``to_*``
    open at the end of the block (none where ``to_kind`` is null, itself where it equals ``kind``
    and ``to_until`` is null).  The first step that fits holds.
    """
    n = len(kinds)
    leaves = [None] * (n + 1)
    other = n
    for i in range(n - 1, -1, -1):
        if i + 1 < n and kinds[i + 1] != kinds[i]:
            other = i + 1
        if untils[i] is None:
            leaves[i] = leaves[i + 1]
            continue
        expired = bisect_left(clocks, untils[i], i + 1)
        if min(expired, other) == n:
            leaves[i] = (kinds[i], untils[i], ids[i])
        else:
            leaves[i] = leaves[expired if expired <= other else other + 1]

    def step(kind, upto, to):
        to = to or (None, None, None)
        return {"kind": kind, "upto": upto, "to_kind": to[0], "to_until": to[1], "to_id": to[2]}

    steps = [step(IDLE, FOREVER, leaves[0])]
    for kind in opening:
        first_other = next((i for i, k in enumerate(kinds) if k != kind), n)
        runs = []
        for i in range(min(first_other + 1, n)):
            if runs and runs[-1][1] == leaves[i]:
                runs[-1][0] = clocks[i]
            else:
                runs.append([clocks[i], leaves[i]])
        steps += [step(kind, upto, to) for upto, to in runs]
        steps.append(step(kind, FOREVER, leaves[first_other + 1] if first_other < n else (kind, None, None)))
    return steps


def _walk(period, steps):
    kind, until, _ = period or (IDLE, 0, None)
    for s in steps:
        if s["kind"] == kind and until <= s["upto"]:
            if s["to_kind"] is None:
                return None
            return period if s["to_until"] is None else (s["to_kind"], s["to_until"], s["to_id"])
    raise ValueError(f"no step for a period of kind {kind}")


def _batches(rows: Iterator[tuple], fields: Sequence[pa.Field], size: int = 4096) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(fields)
    while held := list(islice(rows, size)):
        arrays = [pa.array(values, field.type) for values, field in zip(zip(*held), schema)]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _summaries(keys: int, opening: Sequence[int]):
    """Arrow function: one row per block with its first clock and its steps."""
    step = pa.struct([("kind", pa.int32()), ("upto", pa.int64()), ("to_kind", pa.int32()), ("to_until", pa.int64()),
                      ("to_id", pa.int64())])

    def run(batches):
        for head in batches:
            fields = [*list(head.schema)[:keys + 1], pa.field("_first", pa.int64()), pa.field("_steps", pa.list_(step))]
            groups = _groups(chain([head], batches), keys + 1)
            yield from _batches(((*key, rows[0][1], block_steps(*zip(*rows), opening)) for key, rows in groups), fields)
    return run


def _entries(keys: int):
    """Arrow function over the blocks of each key in order: the period open at each block's start.

    A row without a block holds the period still open after the key's last block.
    """
    def walked(batches):
        current, period = None, None
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                key, (block, first, steps) = row[:keys], row[keys:]
                if key != current:
                    if period:
                        yield (*current, None, *period)
                    current, period = key, None
                if period and period[1] > first:
                    yield (*key, block, *period)
                period = _walk(period, steps)
        if period:
            yield (*current, None, *period)

    def run(batches):
        for head in batches:
            fields = [*list(head.schema)[:keys], pa.field("_block", pa.int64()), pa.field("_kind", pa.int32()),
                      pa.field("_until", pa.int64()), pa.field("_enters", pa.int64())]
            yield from _batches(walked(chain([head], batches)), fields)
    return run


def _roles(key_columns: Sequence[str], row_id: str):
    """Arrow function over the rows of each block in order: adds ``opened_by`` and ``role``."""
    def run(batches):
        current, period = None, None
        for batch in batches:
            keys = zip(*[batch.column(c).to_pylist() for c in key_columns])
            ids, kinds, clocks, untils, enters = (
                batch.column(c).to_pylist() for c in (row_id, "_kind", "_clock", "_until", "_enters"))
            openers, roles = [None] * len(ids), [None] * len(ids)
            for i, key in enumerate(keys):
                if key != current:
                    current, period = key, None
                if enters[i] is not None:
                    period = (kinds[i], untils[i], enters[i])
                elif period and clocks[i] < period[1]:
                    openers[i], roles[i] = period[2], JOINS if kinds[i] == period[0] else ENDS
                    period = period if roles[i] == JOINS else None
                elif untils[i] is not None:
                    period = (kinds[i], untils[i], ids[i])
                    openers[i], roles[i] = ids[i], OPENS
                else:
                    period = None
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(openers, pa.int64()), pa.array(roles, pa.string())],
                                             names=[*batch.schema.names, "opened_by", "role"])
    return run


def periods(df: DataFrame, keys: Sequence[str], order: Sequence[str], row_id: str, kind: Column, clock: Column,
            until: Column, block: Column, payload: Sequence[str] = (),
            opening: Sequence[int] = (0, 1), carried: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(rows, still_open)`` of the periods described above.

    ``rows`` has ``keys``, ``row_id``, ``payload``, ``opened_by`` (``row_id`` of the opener) and
    ``role`` (``opens``, ``joins`` or ``ends``) for every row that belongs to a period.
    ``still_open`` has one row per key whose last period neither ended nor expired on a row:
    ``keys, kind, until, opened_by``.  Passing it as ``carried`` with the next rows goes on where
    these stopped.  ``opening`` lists the kinds that may open a period, ``block`` never falls along
    ``order``, and ``row_id`` is a unique integer.
    """
    keys, order = list(keys), list(order)
    names = list(dict.fromkeys([*keys, *order, row_id, *payload]))
    base = df.select(*names, kind.cast("int").alias("_kind"), clock.cast("bigint").alias("_clock"),
                     until.cast("bigint").alias("_until"), block.cast("bigint").alias("_block"))

    def ddl(columns):
        return ", ".join(f"`{c}` {base.schema[c].dataType.simpleString()}" for c in columns)

    in_order = base.repartition(*keys, "_block").sortWithinPartitions(*keys, "_block", *order)
    blocks = in_order.select(*keys, "_block", "_kind", "_clock", "_until", F.col(row_id).cast("bigint")).mapInArrow(
        _summaries(len(keys), opening), f"{ddl(keys)}, _block bigint, _first bigint, _steps {STEPS}")
    if carried is not None:
        start = F.struct(F.lit(IDLE), F.lit(FOREVER), "kind", "until", "opened_by")
        blocks = blocks.unionByName(carried.select(*keys, F.lit(-FOREVER).alias("_block"), F.lit(-FOREVER).alias("_first"),
                                                   F.array(start).cast(STEPS).alias("_steps")))
    entries = blocks.repartition(*keys).sortWithinPartitions(*keys, "_block").mapInArrow(
        _entries(len(keys)), f"{ddl(keys)}, _block bigint, _kind int, _until bigint, _enters bigint")

    # A period open at a block's start goes in front of the block's rows as a row of its own.
    marked = base.withColumn("_enters", F.lit(None).cast("bigint")).unionByName(
        entries.where(F.col("_block").isNotNull()), allowMissingColumns=True)
    marked = marked.repartition(*keys, "_block").sortWithinPartitions(
        *keys, "_block", F.col("_enters").desc_nulls_last(), *order)
    rows = marked.mapInArrow(_roles([*keys, "_block"], row_id),
                             f"{ddl(base.columns)}, _enters bigint, opened_by bigint, role string")
    still_open = entries.where(F.col("_block").isNull()).select(
        *keys, F.col("_kind").alias("kind"), F.col("_until").alias("until"), F.col("_enters").alias("opened_by"))
    return rows.where(F.col("role").isNotNull()).select(*names, "opened_by", "role"), still_open
