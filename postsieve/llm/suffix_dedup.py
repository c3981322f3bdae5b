"""Byte-level substring deduplication using per-shard suffix arrays (Lee et al., ACL 2022).

Spark partitions the text so that identical substrings land in the same shard (see ``stretches``). Each shard's suffix
array is built with a two-stage sort (Itoh and Tanaka, 1999), and the longest common prefix (LCP) of adjacent suffixes
identifies duplicates. The first occurrence of each substring is kept.

Matches never cross document boundaries, but may overlap or occur within one document. Texts shorter than the match
length are unchanged. Other edge cases are handled as described in ``corpus``, so a duplicated row does not match itself.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.batches import (
    Batches,
    split_batches,
    lengths_to_offsets,
    as_byte_array,
    rows_to_columns,
    byte_lengths,
    map_batches,
    iter_rows,
    find_true_runs,
    align_batches_by_key,
)
from postsieve.llm.corpus import stored, select_texts
from postsieve.llm.stretches import SPANS_PER_ANCHOR, Windows, find_candidate_spans

# Number of suffix bytes packed into a sort key. The key's last byte stores the unpadded length.
_KEY_BYTES = 7
# The working arrays for a shard of about this size fit in the CPU cache.
_SHARD_BYTES = 2**17
_BLOCK_BYTES = 2**21


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, per_anchor: int = SPANS_PER_ANCHOR
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs earlier, ordered by document ID and then position.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges (``start``, exclusive ``end``)
    and the ``kept`` bytes. ``kept`` is binary because a range may end inside a UTF-8 character.
    """
    corpus = select_texts(docs).selectExpr("doc_id", "binary(text) AS text")
    spans = find_candidate_spans(corpus, Windows.of_bytes(length), per_anchor)
    first_occurrences = (
        map_batches(
            spans.shards(),
            partial(_find_first_occurrences, length),
            "doc_id bigint, start int, n int",
        )
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(start, n)) AS runs"))
        .selectExpr(
            "doc_id", "runs.start AS original_starts", "runs.n AS original_counts"
        )
    )
    candidates = spans.suspects.select("doc_id", "starts", "n_windows")
    doc_ranges = stored(
        candidates.join(first_occurrences, "doc_id", "left"), "repeat_marks"
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(
        corpus.join(doc_ranges, "doc_id", "left"),
        partial(_rewrite_batches, length),
        schema,
    )


class SuffixArray:
    """Suffix array over a byte array. ``order`` holds the suffix offsets, sorted by their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self._data, self._depth = data, depth
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        self._keys = np.ndarray(
            len(data) + 1, ">u8", padded, strides=(1,)
        ) & ~np.uint64(0xFF)
        self._keys |= np.minimum(np.arange(len(data), -1, -1), _KEY_BYTES).astype(
            np.uint64
        )
        is_s_type = self._smaller_than_successor()
        self.order = self._induced(
            is_s_type, self._sorted_directly(np.flatnonzero(is_s_type))
        )

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: the prefix length each sorted suffix shares with the previous one, up to ``depth``."""
        lcp = np.zeros(len(self.order), np.int64)
        key_diffs = np.zeros(len(self.order), np.uint64)
        rank = np.arange(1, len(self.order))
        left = self.order[:-1]
        right = self.order[1:]
        for offset in range(0, self._depth, _KEY_BYTES):
            keys = self._keys[offset:]
            key_diffs[rank] = current_diffs = keys.take(left) ^ keys.take(right)
            lcp[rank] = offset
            tied = np.flatnonzero(current_diffs == 0)
            rank = rank.take(tied)
            left = left.take(tied)
            right = right.take(tied)
        lcp += sum(
            (key_diffs < 256**byte).view(np.uint8) for byte in range(1, _KEY_BYTES + 1)
        )
        min_lengths = len(self._data) - np.maximum(
            np.append(len(self._data), self.order[:-1]), self.order
        )
        return np.minimum(lcp, np.minimum(min_lengths, self._depth))

    def _smaller_than_successor(self) -> np.ndarray:
        """Return a mask of S-type suffixes, which are smaller than the next suffix. All others are L-type.

        Within a run of equal bytes, the byte after the run determines the type. The last run is always L-type.
        """
        data = self._data
        run_ends = np.flatnonzero(data[:-1] != data[1:])
        run_is_s_type = np.append(data[run_ends] < data[run_ends + 1], False)
        return np.repeat(
            run_is_s_type, np.diff(run_ends, prepend=-1, append=len(data) - 1)
        )

    def _sorted_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Stage one: sort the suffixes with an MSD radix sort, refining only the remaining ties in each pass."""
        suffixes = suffixes[np.argsort(self._keys[suffixes])]
        keys = self._keys[suffixes]
        positions = np.arange(len(suffixes))
        group = np.zeros(len(suffixes), np.int64)
        for offset in range(_KEY_BYTES, self._depth, _KEY_BYTES):
            is_group_start = np.ones(len(keys) + 1, bool)
            is_group_start[1:-1] = (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
            tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
            if not len(tied):
                break
            positions = positions[tied]
            group = np.cumsum(is_group_start[tied])
            keys = self._keys[suffixes[positions] + offset]
            sort_order = np.argsort(keys)
            sort_order = sort_order[_stable_argsort(group[sort_order])]
            suffixes[positions], keys = (
                suffixes[positions[sort_order]],
                keys[sort_order],
            )
        return suffixes

    def _induced(
        self, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
    ) -> np.ndarray:
        """Stage two: induce the order of L-type suffixes by scanning the first-byte buckets in ascending order."""
        data = self._data
        bucket_sizes = np.bincount(data, minlength=256)
        bucket_offsets = lengths_to_offsets(bucket_sizes)
        cumulative_l_counts = np.cumsum(
            bucket_sizes - np.bincount(data[sorted_s_suffixes], minlength=256)
        )
        order = np.empty(len(data), np.int64)
        order[
            np.arange(len(sorted_s_suffixes))
            + cumulative_l_counts[data[sorted_s_suffixes]]
        ] = sorted_s_suffixes
        follows_l_type = np.concatenate(([False], ~is_s_type))
        bucket_heads = bucket_offsets[:-1].copy()

        def insert_predecessors(suffixes: np.ndarray) -> None:
            predecessors = suffixes[follows_l_type[suffixes]] - 1
            first_bytes = data[predecessors]
            counts = np.bincount(first_bytes, minlength=256)
            positions = np.repeat(
                bucket_heads - lengths_to_offsets(counts)[:-1], counts
            ) + np.arange(len(predecessors))
            order[positions] = predecessors[np.argsort(first_bytes, kind="stable")]
            bucket_heads[:] += counts

        insert_predecessors(np.array([len(data)]))
        for byte in np.flatnonzero(bucket_sizes):
            cursor = bucket_offsets[byte]
            while cursor < bucket_heads[byte]:
                start, cursor = cursor, bucket_heads[byte]
                insert_predecessors(order[start:cursor])
            insert_predecessors(order[cursor : bucket_offsets[byte + 1]])
        return order


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of values below 2**31, packing each with its index to use the much faster ``np.sort``."""
    return np.sort(values << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _find_first_occurrences(length: int, batches: Batches):
    """Yield the ranges of start positions at which a substring occurs for the first time."""
    for shard in align_batches_by_key(split_batches(batches, _SHARD_BYTES), "anchor"):
        data = as_byte_array(shard["text"])
        lengths = byte_lengths(shard["text"])
        offsets = lengths_to_offsets(lengths)
        suffixes = SuffixArray(data, length)
        group_ids = np.cumsum(suffixes.common_prefixes() < length, dtype=np.int32)
        fits_in_span = np.arange(len(data)) + length <= np.repeat(offsets[1:], lengths)
        valid_ranks = np.flatnonzero(fits_in_span[suffixes.order])
        # Identical substrings share an anchor, whose spans are in corpus order, so the lowest offset is the earliest.
        is_first = np.zeros(len(data), bool)
        is_first[
            np.minimum.reduceat(
                suffixes.order[valid_ranks],
                np.flatnonzero(np.diff(group_ids[valid_ranks], prepend=0)),
            )
        ] = True
        starts, ends = find_true_runs(is_first)
        row = np.searchsorted(offsets, starts, "right") - 1
        yield shard["doc_id"].to_numpy()[row], shard["start"].to_numpy()[
            row
        ] + starts - offsets[row], ends - starts


def _rewrite_batches(length: int, batches: Batches):
    for block in split_batches(batches, _BLOCK_BYTES):
        yield rows_to_columns(_remove_repeats(length, *row) for row in iter_rows(block))


def _remove_repeats(
    length, doc_id, text, starts, counts, original_starts, original_counts
) -> tuple:
    """Remove every candidate substring that is not a first occurrence from a document."""
    if starts is None:
        return doc_id, len(text), [], text
    is_duplicate_start, removal_mask = np.zeros((2, len(text)), bool)
    for start, count in zip(starts, counts):
        is_duplicate_start[start : start + count] = True
    for start, count in zip(original_starts or (), original_counts or ()):
        is_duplicate_start[start : start + count] = False
    for start, end in zip(*find_true_runs(is_duplicate_start)):
        removal_mask[start : end + length - 1] = True
    removed = list(zip(*(bounds.tolist() for bounds in find_true_runs(removal_mask))))
    return (
        doc_id,
        len(text),
        removed,
        np.frombuffer(text, np.uint8)[~removal_mask].tobytes(),
    )
