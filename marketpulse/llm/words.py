"""Words and word hashes of Arrow text columns, computed column-wise."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_rng = np.random.Generator(np.random.PCG64(20240304))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes, the same on every machine."""
    strings = strings.cast(pa.large_binary())
    if len(strings) == 0:
        return np.zeros(0, np.uint64)
    buffers = strings.buffers()
    ends = np.frombuffer(buffers[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    size = np.diff(ends)
    data = np.frombuffer(buffers[2], np.uint8)[ends[0]:ends[-1]] if buffers[2] else np.zeros(0, np.uint8)
    starts = ends[:-1] - ends[0]
    place = (np.arange(len(data)) - np.repeat(starts, size)).astype(np.uint64)
    with np.errstate(over="ignore"):
        mixed = mix(_BYTE[data] + place * _STEP)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
        return mix(total[starts + size] - total[starts] + size.astype(np.uint64))


@dataclass
class Words:
    """The words of a batch of texts: ``codes`` index ``distinct``; text i has codes[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)


def lower_letters(text: pa.Array) -> pa.Array:
    """The texts as large strings, with A-Z in lower case and all else as it is.

    ``ascii_lower`` gives wrong text where the first string does not begin its buffer, as in a
    cast slice.  It therefore gets a copy.
    """
    text = text.cast(pa.large_string())
    return pc.ascii_lower(text.take(pa.array(np.arange(len(text)))))


def split_words(text: pa.Array, lower: bool = True) -> Words:
    """Words between ASCII white space; null and blank texts have none."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = pc.fill_null(text.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(lower_letters(text) if lower else text)
    flat = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    full = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(counts)), counts)[full]
    words = flat.filter(pa.array(full)).dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))]).astype(np.int64)
    return Words(starts, words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary)


def text_slices(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that memory does not follow the length of texts."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        place = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
