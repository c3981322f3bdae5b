"""A minimal perfect hash for 128-bit keys, using about 3.3 bits per key (Limasset et al., SEA 2017).

Each level is a bit array with two bits per remaining key. A key that hashes to a position without a collision sets
that bit, and colliding keys move to the next level. A key's slot is its rank: the number of set bits before its own.
"""

from collections.abc import Sequence

import numpy as np

from postsieve.llm.batches import lengths_to_offsets
from postsieve.llm.hashing import hash_pairs

_BITS_PER_KEY = 2
_MAX_LEVELS = 128


class PerfectHash:
    """Maps n distinct keys, each given as two unsigned 64-bit halves, to the slots 0 to n - 1."""

    def __init__(self, bits: np.ndarray, level_bytes: Sequence[int]):
        self.bits, self.level_bytes = bits, level_bytes
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        levels = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            n_bits = 8 * (len(high) * _BITS_PER_KEY // 8 + 1)
            positions = _bit_positions(high, low, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little"))
            has_collision = ~is_unique[positions]
            high = high[has_collision]
            low = low[has_collision]
        return cls(
            np.concatenate([np.empty(0, np.uint8), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key outside the original key set gets -1 or another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (offset, n_bytes) in enumerate(
            zip(lengths_to_offsets(self.level_bytes), self.level_bytes)
        ):
            byte, bit = np.divmod(
                8 * offset
                + _bit_positions(high[pending], low[pending], level, 8 * n_bytes),
                8,
            )
            found = (self.bits[byte] >> bit & 1).astype(bool)
            byte, bit = byte[found], bit[found]
            slots[pending[found]] = self._set_before[byte] + np.bitwise_count(
                self.bits[byte] & ((1 << bit) - 1)
            )
            pending = pending[~found]
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_bits: int
) -> np.ndarray:
    hashes = hash_pairs(hash_pairs(low + np.uint64(level), high), low)
    return ((hashes >> np.uint64(32)) * np.uint64(n_bits) >> np.uint64(32)).view(
        np.int64
    )
