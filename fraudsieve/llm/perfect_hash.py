"""Minimal perfect hashing of digests using cascading bitmaps (Limasset, Rizk, Chikhi and Peterlongo, 2017).

At each level, a key that hashes to a position without a collision sets that bit; colliding keys move to
the next level. A key's slot is the number of set bits before its own. This uses under four bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_KEY = 2

# The odd multipliers of the SplitMix64 generator.
LEVEL_STEP = 0x9E3779B97F4A7C15
MIXER = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n keys it was built from to the slots 0 to n - 1. Keys are rows of unsigned 64-bit words."""

    levels: list[bytes]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from distinct keys. Input order does not matter."""
        levels = []
        while len(keys):
            num_bits = -(-BITS_PER_KEY * len(keys) // 8) * 8
            positions = _hash_to_positions(keys, len(levels), num_bits)
            bits = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(bits).tobytes())
            keys = keys[~bits[positions]]
            if not bits.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        rank_offset = 0
        for level, bitmap in enumerate(self.levels):
            bits = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
            ranks = rank_offset + np.cumsum(bits)
            positions = _hash_to_positions(keys[unresolved], level, len(bits))
            found = bits[positions]
            slots[unresolved[found]] = ranks[positions[found]] - 1
            unresolved = unresolved[~found]
            rank_offset = ranks[-1]
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    state = np.full(len(keys), (level + 1) * LEVEL_STEP % 2**64, np.uint64)
    for word in keys.T:
        state = (state ^ word) * np.uint64(MIXER)
        state ^= state >> np.uint64(31)
    return (state % np.uint64(num_bits)).astype(np.int64)
