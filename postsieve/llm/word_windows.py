"""Generate one sliding window per word of each text, block by block within a task.

A *window* is ``w1 w2 w3 w4``: a word ``w3``, the two words before it and the one after it. Words are 64-bit hashes,
and the key of an n-gram is the XOR of its words, each shifted by its distance from the last one.

Shuffle cost depends far more on row count than on bytes, so windows for the same shard are batched into *packs*:
rows with one array per window column.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from postsieve.llm.batches import (
    Batches,
    Columns,
    split_batches,
    lengths_to_offsets,
    as_byte_array,
    byte_lengths,
    find_true_runs,
)
from postsieve.llm.hashing import hash_pairs, span_hashes

# A block's texts are contiguous in memory, so append a space to each to terminate its last word.
TEXT_BYTES_EXPR = "binary(concat(text, ' ')) AS text"
NGRAM_COUNT_SCHEMA = "n int NOT NULL, ngram bigint NOT NULL, count bigint NOT NULL"
# ``own_w2w3`` is the count of ``w2 w3`` in the window's document. Counts are 0 for n-grams the row does not represent.
WINDOW_COLUMNS = {
    **dict.fromkeys(
        ("doc_id", "w2", "key_w2w3", "key_w1w2w3", "key_w2w3w4"), LongType()
    ),
    **dict.fromkeys(
        ("own_w2", "own_w3", "own_w2w3", "own_w1w2w3", "own_w2w3w4"), IntegerType()
    ),
}
WINDOW_SCHEMA = StructType(
    [
        StructField("shard", IntegerType(), False),
        *(
            StructField(name, ArrayType(data_type, False), False)
            for name, data_type in WINDOW_COLUMNS.items()
        ),
    ]
)
W3_EXPR = "shiftleft(w2, 1) ^ key_w2w3 AS w3"
# Maximum windows per pack, and maximum windows a task buffers while filling packs.
PACK_WINDOWS = 2**11
_WINDOW_BUFFER_SIZE = 2**19
# Pads positions before the start and after the end of a text. Any well-mixed constant works.
_PADDING_HASH = np.uint64(0x9E3779B97F4A7C15)
_SLOT_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def tally(size: int, rarity: int, batches: Batches) -> Iterator[Columns]:
    """Yield per-block counts: total words (``n`` = 0), all unigrams, and longer n-grams above ``1 / rarity`` frequency."""
    for block in _iter_window_blocks(batches, size):
        yield [0], [0], [len(block.w3)]
        for n, keys in enumerate(block.keys(), 1):
            yield _count_ngrams(n, keys, above=0 if n == 1 else len(keys) // rarity)


def tally_hot(size: int, hot: np.ndarray, batches: Batches) -> Iterator[Columns]:
    """Yield per-block counts of the ``hot`` bigrams and trigrams."""
    for block in _iter_window_blocks(batches, size):
        for n, keys in enumerate(block.keys()[1:], 2):
            yield _count_ngrams(n, keys[_among(keys, hot)], above=0)


def packs(
    size: int, hot: np.ndarray, part: int, parts: int, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Pack the output of ``generate_windows`` for one partition into ``WINDOW_SCHEMA`` rows."""
    chunks = generate_windows(size, hot, part, parts, shards, batches)
    for shard_ids, *columns in _coalesce_chunks(
        chunks, min(shards * PACK_WINDOWS // 2, _WINDOW_BUFFER_SIZE)
    ):
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        shard_ids = shard_ids[order]
        starts = np.union1d(
            np.flatnonzero(np.diff(shard_ids)) + 1,
            np.arange(0, len(shard_ids), PACK_WINDOWS),
        )
        offsets = np.append(starts, len(shard_ids)).astype(np.int32)
        yield shard_ids[starts], *(
            pa.ListArray.from_arrays(offsets, column.take(order)) for column in columns
        )


def generate_windows(
    size: int, hot: np.ndarray, part: int, parts: int, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Yield the windows whose middle bigram ``w2 w3`` hashes to partition ``part``, each with its ``shard`` within it.

    Windows are sharded by bigram hash. To limit skew, a window with a ``hot`` bigram is split into a row for
    ``w1 w2 w3`` and a row for ``w2 w3 w4``, each sharded by its trigram. If the trigram is also hot, the row is
    sharded by its position in the corpus.
    """
    for block in _iter_window_blocks(batches, size):
        indices = np.flatnonzero(
            (_key(block.w2, block.w3) >> 1).astype(np.uint32) % parts == part
        )
        doc_id, w1, w2, w3, w4 = (
            column[indices]
            for column in (block.doc_id, block.w1, block.w2, block.w3, block.w4)
        )
        bigram, left_trigram, right_trigram = (
            _key(w2, w3),
            _key(w1, w2, w3),
            _key(w2, w3, w4),
        )
        word_counts = _count_occurrences(block.w3 ^ block.doc_id)
        bigram_counts = _count_occurrences(bigram ^ doc_id) * (w2 != _PADDING_HASH)
        left_counts = _count_occurrences(left_trigram ^ doc_id) * (w1 != _PADDING_HASH)
        right_counts = _count_occurrences(right_trigram ^ doc_id) * (
            (w2 != _PADDING_HASH) & (w4 != _PADDING_HASH)
        )

        is_hot = _among(bigram, hot)
        left_rows, right_rows = np.flatnonzero(is_hot), np.flatnonzero(
            is_hot & (right_counts > 0)
        )
        shard_keys = bigram.copy()
        shard_keys[left_rows] = block.scattered(
            left_trigram[left_rows], indices[left_rows], hot
        )
        # Zero the key of any trigram that a row does not represent, to avoid double counting.
        zeros = np.zeros(len(right_rows), np.int32)
        yield (
            _assign_shards(shard_keys, shards),
            *(
                column.view(np.int64)
                for column in (
                    doc_id,
                    w2,
                    bigram,
                    left_trigram,
                    right_trigram * ~is_hot,
                )
            ),
            *(
                word_counts[indices - 1],
                word_counts[indices],
                bigram_counts,
                left_counts,
                right_counts * ~is_hot,
            ),
        )
        yield (
            _assign_shards(
                block.scattered(right_trigram[right_rows], indices[right_rows], hot),
                shards,
            ),
            *(
                column[right_rows].view(np.int64)
                for column in (
                    doc_id,
                    w2,
                    bigram,
                    left_trigram * ~is_hot,
                    right_trigram,
                )
            ),
            *(zeros, zeros, bigram_counts[right_rows], zeros, right_counts[right_rows]),
        )


def _coalesce_chunks(
    chunks: Iterable[Columns], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive chunks until they reach ``min_rows`` rows. The final chunk may be smaller."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        if len(chunk[0]):
            buffer.append(chunk)
            n_rows += len(chunk[0])
        if n_rows >= min_rows:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, n_rows = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


class _WindowBlock:
    """The windows of a block, stored as one array per column."""

    def __init__(self, block: pa.RecordBatch):
        lowered = pc.ascii_lower(block["text"].cast(pa.binary()).view(pa.string()))
        data = as_byte_array(lowered)
        starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        doc_offsets = np.searchsorted(starts, lengths_to_offsets(byte_lengths(lowered)))
        self._firsts = np.unique(doc_offsets)[:-1]
        self.doc_id = np.repeat(
            block["doc_id"].to_numpy().view(np.uint64), np.diff(doc_offsets)
        )
        self.w3 = span_hashes(data, starts, ends)
        self.w2 = _shift_words(self.w3, 1, self._firsts)
        self.w1 = _shift_words(self.w2, 1, self._firsts)
        self.w4 = _shift_words(self.w3, -1, self._firsts - 1)

    def keys(self) -> list[np.ndarray]:
        """Return the keys of the unigram, bigram and trigram ending at each word."""
        return [self.w3, _key(self.w2, self.w3), _key(self.w1, self.w2, self.w3)]

    def scattered(
        self, keys: np.ndarray, indices: np.ndarray, hot: np.ndarray
    ) -> np.ndarray:
        """Replace hot keys with a hash of document id and word position, which is deterministic across task retries."""
        positions = (
            indices - self._firsts[np.searchsorted(self._firsts, indices, "right") - 1]
        )
        return np.where(
            _among(keys, hot),
            hash_pairs(self.doc_id[indices], positions.astype(np.uint64)),
            keys,
        )


def _iter_window_blocks(batches: Batches, size: int) -> Iterator[_WindowBlock]:
    return map(_WindowBlock, split_batches(batches, size))


def _shift_words(words: np.ndarray, shift: int, pad_indices: np.ndarray) -> np.ndarray:
    shifted = np.roll(words, shift)
    shifted[pad_indices] = _PADDING_HASH
    return shifted


def _key(*words: np.ndarray) -> np.ndarray:
    return reduce(lambda key, word: (key << 1) ^ word, words)


def _assign_shards(shard_keys: np.ndarray, shards: int) -> np.ndarray:
    return (shard_keys >> 33).astype(np.int32) % shards


def _count_ngrams(n: int, keys: np.ndarray, above: int) -> Columns:
    keys, counts = np.unique(keys, return_counts=True)
    is_frequent = counts > above
    return (
        np.full(is_frequent.sum(), n, np.int32),
        keys[is_frequent].view(np.int64),
        counts[is_frequent],
    )


def _among(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(False)


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the occurrence count of the key at each index. Uses a hash table, falling back to a sort for collisions."""
    bits = len(keys).bit_length() + 2
    slots = ((keys * _SLOT_MULTIPLIER) >> (64 - bits)).view(np.int64)
    table = np.empty(2**bits, np.int32)
    table[slots] = np.arange(len(keys), dtype=np.int32)
    codes = table.take(slots).astype(np.intp)
    collisions = np.flatnonzero(keys.take(codes) != keys)
    _, first_indices, inverse = np.unique(
        keys[collisions], return_index=True, return_inverse=True
    )
    codes[collisions] = collisions[first_indices][inverse]
    return np.bincount(codes).astype(np.int32).take(codes)
