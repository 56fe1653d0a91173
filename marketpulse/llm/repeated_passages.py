"""Removal of byte passages that an earlier document already holds.

Every window of ``length`` bytes belongs to the smallest hash among its short grams,
so equal windows share that anchor wherever they stand.  Runs of windows with one
anchor are segments.  Only anchors that several documents hold matter.  If all segments
of one are alike, its smallest document is the first to hold them.  Otherwise the distinct
segments meet in shards, where windows are sorted like the suffixes of a suffix array cut
at ``length`` bytes, and equal neighbours give the first document of each window.
Documents then look up their own segments, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.blocks import block_count, read_table
from marketpulse.llm.words import mix, text_slices
from marketpulse.session import staged

GRAM = 16  # two 8-byte words
BLOCK_BYTES = 8 << 20
#: Text hashed at once.  The arrays take about 75 bytes for each of its bytes.
PIECE_BYTES = 512 << 10
_BASE = 0x5851F42D4C957F2D
#: Anchors keep 48 bits, which travel in less room; two grams with one anchor only cost a comparison.
_ANCHOR_BITS = np.uint64(2**48 - 1)
_VALUES, _WORDS = np.split(np.random.Generator(np.random.PCG64(31)).integers(1, 2**63, 260, dtype=np.uint64) | np.uint64(1), [256])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base, and of its inverse, from 0 to ``size``."""
    bases = np.repeat(np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64), size + 1, axis=1)
    bases[:, 0] = 1
    return tuple(np.cumprod(bases, axis=1, dtype=np.uint64))


class Rolling:
    """Hashes of any byte ranges of one array."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(max(-(-len(data) // PIECE_BYTES), 1) * PIECE_BYTES)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    words = np.empty(len(data) - 7, np.uint64)
    for k in range(min(8, len(words))):
        words[k::8] = np.frombuffer(data[k:], "<u8", (len(data) - k) // 8)
    hashes = words[:-8] * _WORDS[0] + words[8:] * _WORDS[1]
    hashes ^= hashes >> np.uint64(31)
    hashes *= _WORDS[2]
    return hashes


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each begins."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2], np.uint8)[ends[0]:ends[-1]] if binary.buffers()[2] else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def pieces(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """The texts in portions of bounded size: bytes, begins, the text each belongs to, and the place in ``data``.

    A long text is cut so that every window of ``length`` bytes lies within one portion.
    """
    n = np.maximum(-(-(np.diff(starts) - length + 1) // PIECE_BYTES), 1)
    row = np.repeat(np.arange(len(n)), n)
    part = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    begin = starts[row] + part * PIECE_BYTES
    end = np.minimum(begin + PIECE_BYTES + length - 1, starts[row + 1])
    long = n[row] > 1
    apart = (np.diff(begin // PIECE_BYTES) != 0) | long[1:] | long[:-1]
    cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(row)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield data[begin[a]:end[b - 1]], np.append(begin[a:b], end[b - 1]) - begin[a], row[a:b], int(begin[a])


def window_starts(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and text of every window of ``length`` bytes that lies within one text."""
    n = np.maximum(np.diff(starts) - length + 1, 0)
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + starts[:-1][owner], owner


def segments(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, begin, end and anchor of every run of windows with the same anchor."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    least = gram_hashes(data)
    span, grams = 1, length - GRAM + 1
    while span < grams:  # least[i] covers the grams i .. i + span - 1
        step = min(span, grams - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    last = starts[:-1] + np.maximum(np.diff(starts) - length + 1, 0)  # where the windows of each text end
    first = np.ones(len(least) + 1, bool)
    first[1:-1] = least[1:] != least[:-1]
    for borders in (starts, last):
        first[borders[borders < len(first)]] = True
    places = np.flatnonzero(first)
    begin, end = places[:-1], places[1:] + length - 1
    owner = np.searchsorted(starts, begin, "right") - 1
    use = begin < last[owner]
    return owner[use], begin[use], end[use], (least[begin[use]] & _ANCHOR_BITS).view(np.int64)


def each_once(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place of every distinct key, in order of the keys, and its least ``low`` and greatest ``high``."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    at = np.flatnonzero(new)
    return order[at], np.minimum.reduceat(low[order], at) if len(at) else low, np.maximum.reduceat(high[order], at) if len(at) else high


def _first_documents(length: int):
    """For each segment of a block that an earlier document shortens: window numbers where the first document changes, and those documents."""

    def find(rows: pa.Table) -> pa.Table:
        low, high = rows["low"].to_numpy(), rows["high"].to_numpy()
        data, starts = flat_bytes(pa.concat_arrays(rows["bytes"].chunks))
        content = Rolling(data).of(starts[:-1], starts[1:]).view(np.int64)
        chosen, low, _ = each_once(content, low, high)
        data, starts = flat_bytes(pa.concat_arrays(rows["bytes"].take(pa.array(chosen)).chunks))
        at, owner = window_starts(starts, length)
        hashes = Rolling(data).of(at, at + length)
        order = np.argsort(hashes, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = hashes[order][1:] != hashes[order][:-1]
        least = np.minimum.reduceat(low[owner][order], np.flatnonzero(new))
        first = np.empty(len(order), np.int64)
        first[order] = least[np.cumsum(new) - 1]
        change = np.ones(len(at), bool)
        change[1:] = (first[1:] != first[:-1]) | (owner[1:] != owner[:-1])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[change], minlength=len(chosen)))]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x)) for x in ((at - starts[:-1][owner])[change], first[change])]
        earliest = np.minimum.reduceat(first[change], offsets[:-1])
        own = np.searchsorted(content[chosen], content)
        shorter = np.flatnonzero(earliest[own] < high)
        lists = [x.take(pa.array(own[shorter])) for x in lists]
        return pa.table({"block": rows["block"].take(pa.array(shorter)), "s": content[shorter], "places": lists[0], "docs": lists[1]})
    return find


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the bytes ``kept`` of every row of ``docs``.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller id.  Strings are judged on the texts as given and never
    cross documents.  A null text is empty and a null id counts as -1; rows that share an id do not
    shorten each other.
    """
    blocks = block_count(docs, text_col, BLOCK_BYTES)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("d"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(blocks)).cast("int").alias("block"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            for data, starts, row, _ in pieces(*flat_bytes(batch.column(1)), length):
                owner, begin, end, anchor = segments(data, starts, length)
                content = Rolling(data).of(begin, end).view(np.int64)
                order = np.lexsort((content, anchor))
                new = np.ones(len(order), bool)
                new[1:] = np.any([np.diff(x[order]) != 0 for x in (anchor, content, owner)], axis=0)
                kept = np.sort(order[new])  # rows of one document side by side compress better
                ids, block = (pa.array(batch.column(k).to_numpy()[row[owner[kept]]]) for k in (0, 2))
                yield pa.RecordBatch.from_arrays([ids, block, pa.array(content[kept]), pa.array(anchor[kept])], ["d", "block", "s", "a"])

    held, same = rows.select("d", "text", "block").mapInArrow(anchors, "d long, block int, s long, a long"), Window.partitionBy("a")
    shared = held.select("d", "block", "s", "a", F.min("d").over(same).alias("low"), F.max("d").over(same).alias("high"),
                         (F.min("s").over(same) == F.max("s").over(same)).alias("alike")).where("low < high AND (low < d OR NOT alike)")
    # Few segments are shared.  They are written down, so that the exchange of all segments is gone before texts are exchanged.
    shared = staged(shared.select("block", "alike", F.when(F.col("alike"), F.col("s")).otherwise(F.col("a")).alias("key"),
                                  F.when(F.col("alike"), F.col("low")).alias("low")), "shared-segments")
    # Where all segments of an anchor are alike, the first document of their windows is known without their bytes.
    direct = shared.where("alike").select("block", F.col("key").alias("s"), F.array(F.lit(0).cast("long")).alias("places"), F.array("low").alias("docs"))
    wanted = shared.where("NOT alike").select(F.col("key").alias("a"), "block")

    def pick(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        common = np.unique(wanted["a"].to_numpy())
        out = [pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())],
                        ["s", "shard", "low", "high", "bytes"])]
        for batch in text_slices(texts.select(["d", "text"]).to_batches() if len(common) else [], 1):
            ids = batch.column(0).to_numpy()
            for data, starts, row, _ in pieces(*flat_bytes(batch.column(1)), length):
                owner, begin, end, anchor = segments(data, starts, length)
                use = common[np.minimum(np.searchsorted(common, anchor), len(common) - 1)] == anchor
                d, begin, end, anchor = ids[row[owner[use]]], begin[use], end[use], anchor[use]
                content = Rolling(data).of(begin, end).view(np.int64)
                chosen, low, high = each_once(content, d, d)
                raw = data.tobytes()
                out.append(pa.table({"s": content[chosen], "shard": anchor[chosen] % (4 * blocks), "low": low, "high": high, "bytes": pa.array(
                    [raw[b:e] for b, e in zip(begin[chosen].tolist(), end[chosen].tolist())], pa.binary())}))
        found = pa.concat_tables(out)
        chosen, low, high = each_once(*(found[c].to_numpy() for c in ("s", "low", "high")))
        found = found.take(pa.array(chosen))
        return pa.table({"block": pa.repeat(texts["block"][0], len(found)), "low": low, "high": high, "shard": found["shard"],
                         "bytes": found["bytes"]})

    # Both searches by block read one exchange of the texts, so they stay in one query.
    asked = (rows.groupBy("block").cogroup(wanted.groupBy("block"))
             .applyInArrow(pick, "block int, low long, high long, shard long, bytes binary")
             .groupBy("shard").applyInArrow(_first_documents(length), "block int, s long, places array<long>, docs array<long>")
             .unionByName(direct))

    def cut(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.combine_chunks()
        keys, at = np.unique(known["s"].to_numpy(), return_index=True)
        lists = known.select(["places", "docs"]).take(pa.array(at)).combine_chunks()
        sizes = pc.list_value_length(lists["places"]).to_numpy().astype(np.int64)
        places, firsts = (pc.list_flatten(lists[c]).to_numpy() for c in ("places", "docs"))
        offsets = np.cumsum(sizes) - sizes
        out = []
        for batch in text_slices(texts.select(["d", "text"]).to_batches(), 1):
            data, starts = flat_bytes(batch.column(1))
            ids = batch.column(0).to_numpy()
            change = np.zeros(len(data) + 1, np.int32)
            for part, borders, row, place in pieces(data, starts, length) if len(keys) else ():
                owner, begin, end, _ = segments(part, borders, length)
                content = Rolling(part).of(begin, end).view(np.int64)
                found = np.minimum(np.searchsorted(keys, content), len(keys) - 1)
                hit = np.flatnonzero(keys[found] == content)
                size = sizes[found[hit]]
                run = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)  # numbers the runs of each segment
                each, at = np.repeat(hit, size), run + np.repeat(offsets[found[hit]], size)
                start = begin[each] + places[at]
                stop = np.append(start[1:], 0)[:len(start)] + length - 1
                final = run == np.repeat(size, size) - 1
                stop[final] = end[each][final]
                gone = firsts[at] < ids[row[owner[each]]]
                change[place:place + len(part) + 1] += (np.bincount(start[gone], minlength=len(part) + 1)
                                                        - np.bincount(stop[gone], minlength=len(part) + 1)).astype(np.int32)
            gone = np.cumsum(change, dtype=np.int32)[:-1] > 0
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            inner = starts[:-1][np.diff(starts) > 0]
            edge[inner] = gone[inner]
            spans, removed = (np.concatenate([[0], np.cumsum(x)]) for x in (edge, gone))
            out.append(pa.table({
                "doc_id": ids, "n_bytes": np.diff(starts), "n_removed": removed[starts[1:]] - removed[starts[:-1]],
                "n_spans": spans[starts[1:]] - spans[starts[:-1]],
                "kept": pa.array([data[a:b][~gone[a:b]].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())}))
        return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()),
                                                           "n_removed": pa.array([], pa.int64()), "n_spans": pa.array([], pa.int64()),
                                                           "kept": pa.array([], pa.binary())})

    return rows.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document of ``documents`` without passages of 50 bytes or more that an earlier one holds."""
    out = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
