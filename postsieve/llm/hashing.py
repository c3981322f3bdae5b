"""Vectorised 64-bit hashing of words and sliding windows."""

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

from postsieve.llm.batches import lengths_to_offsets

# Odd multipliers with well-distributed bits, taken from the SplitMix64 finaliser.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span by mixing each 8-byte chunk with the remaining length and summing the results."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - start).view(np.uint64)
        mixed = hash_pairs(
            hash_pairs(
                uint64_view[start] << (64 - 8 * np.minimum(remaining, 8)), remaining
            ),
            remaining,
        )
        return mixed ^ (mixed >> 32)

    hashes = hash_chunks(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_chunk_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    offsets = lengths_to_offsets(extra_chunk_counts)
    chunk_starts = np.repeat(
        starts[long_spans] - 8 * offsets[:-1], extra_chunk_counts
    ) + 8 * np.arange(1, offsets[-1] + 1)
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(chunk_starts, np.repeat(ends[long_spans], extra_chunk_counts)),
        offsets[:-1],
    )
    return hashes


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values."""
    return _reduce_sliding_windows(
        values.astype(np.uint64, copy=False), window_size, hash_pairs
    )


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    return _reduce_sliding_windows(values, window_size, np.minimum)


def _reduce_sliding_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce sliding windows by doubling, in log2(window_size) passes. The two halves may overlap in the last pass."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _SECOND_MULTIPLIER
    return mixed
