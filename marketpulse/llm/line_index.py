"""A minimal perfect hash over 64-bit keys with value arrays beside it."""

from __future__ import annotations

import numpy as np

from marketpulse.llm.words import mix

_GAMMA = 2
_LEVEL = np.uint64(0xD6E8FEB86659FD93)


class PerfectHash:
    """Maps n distinct keys to 0..n-1 with a few bits a key.

    Each level is a bit array twice as long as the keys that reach it; a key
    that meets no other in its slot stays there, the rest go one level down.
    A key's number is the count of set bits before its own.  Keys that were
    not put in get some number or -1, so callers compare a fingerprint.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        before = 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits, dtype=np.int64) - bits)
            before += int(bits.sum())

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (mix(keys + np.uint64(level + 1) * _LEVEL) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        keys, levels = keys.astype(np.uint64), []
        while len(keys):
            size = _GAMMA * len(keys) + 1
            slot = cls._slot(keys, len(levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[slot]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        keys = keys.astype(np.uint64)
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            if not len(left):
                break
            slot = self._slot(keys[left], level, len(bits))
            hit = bits[slot]
            found[left[hit]] = ranks[slot[hit]]
            left = left[~hit]
        return found

    def pack(self) -> bytes:
        head = np.array([len(self.levels), *map(len, self.levels)], np.int64)
        return head.tobytes() + b"".join(np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def unpack(cls, data: bytes) -> "PerfectHash":
        n = int(np.frombuffer(data, np.int64, 1)[0])
        sizes = np.frombuffer(data, np.int64, n, 8)
        at, levels = 8 * (n + 1), []
        for size in sizes:
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=int(size)).astype(bool))
            at += len(packed)
        return cls(levels)
