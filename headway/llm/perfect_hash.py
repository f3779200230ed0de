"""Minimal perfect hashing of distinct integers, with numpy."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well spread 64-bit values, other ones on every level."""
    mixed = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class PerfectHash:
    """Gives each of n distinct keys its own slot from 0 to n - 1, in about four
    bits a key.

    Every level has twice as many bits as keys are left. A key that has a bit to
    itself sets it, and the others go on to the next level. A key's slot is the
    number of bits set before its own."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            places = _mixed(keys, len(self.levels)) % np.uint64(size)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((size, words, placed + np.cumsum(counts) - counts))
            placed += int(counts.sum())
            keys = keys[~alone[places.astype(np.int64)]]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key. A key that was not there at the start gets any
        slot or -1, so compare the slot's key where that can happen."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            places = _mixed(keys[left], level) % np.uint64(size)
            word, bit = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
            own = (words[word] >> bit & np.uint64(1)).astype(bool)
            lower = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[own]] = (before[word] + np.bitwise_count(lower))[own]
            left = left[~own]
        return found
