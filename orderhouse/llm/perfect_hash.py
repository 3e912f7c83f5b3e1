"""Minimal perfect hashing: n known keys get the numbers 0 to n - 1, without storing a map.

Every level has a bit for each place of a table twice as large as its keys. A key whose
place no other key shares sets the bit; the others go on to the next level. A key's
number is the count of set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderhouse.llm.words import mixed

_SEED = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PerfectHash:
    """Bits of all levels in 64-bit words, set bits before each word, and where each level begins."""

    bits: np.ndarray
    before: np.ndarray
    levels: list[tuple[int, int]]

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        """A function for distinct 64-bit keys."""
        left, parts, levels, start = keys.astype(np.uint64), [], [], 0
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            places = cls._places(left, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
            levels.append((start, size))
            start += size
            left = left[~alone[places]]
        bits = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
        return cls(bits, before, levels)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (mixed(keys + _SEED * np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not given gets any number or -1."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, size) in enumerate(self.levels):
            place = start + self._places(keys[left].astype(np.uint64), level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[place >> 6] + below)[hit]
            left = left[~hit]
        return out
