"""Partition a corpus into small shards so that identical text windows are always co-located.

The *anchor* of a window is the minimum hash of its shorter n-grams (a minimizer: Roberts et al., 2004), so identical
windows have identical anchors. A *span* is the text of consecutive windows that share one occurrence of an anchor.
A span whose anchor is unique in the corpus cannot contain a duplicate window, so its text is never shuffled. All other
spans are extracted, deduplicated and partitioned by anchor. To keep shard size independent of corpus size, skewed
anchors (too many distinct spans, as in boilerplate) are replaced by longer anchors and ultimately by the full window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.batches import (
    Batches,
    split_batches,
    lengths_to_offsets,
    rows_to_columns,
    map_batches,
    split_by_weight,
    iter_rows,
)
from postsieve.llm.corpus import stored
from postsieve.llm.hashing import window_hashes, window_minima, word_hashes
from postsieve.scale.joins import JoinSide, lookup, union_all

SPANS_PER_ANCHOR = 2048
_SPAN_SCHEMA = "anchor bigint, doc_id bigint, start int, text binary"
_BLOCK_BYTES = 2**23
_EXTRACT_BLOCK_BYTES = 2**19
# The working arrays for this much text fit in the CPU cache.
_CACHED_BYTES = 2**15


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``width`` tokens (bytes or words), with functions to split, join and numerically encode them."""

    width: int
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    numbers: Callable[[Sequence], np.ndarray]

    def __post_init__(self):
        if self.width < 2:
            raise ValueError("A window must be at least 2 units wide.")

    @classmethod
    def of_bytes(cls, width: int) -> "Windows":
        return cls(width, bytes, bytes, partial(np.frombuffer, dtype=np.uint8))

    @classmethod
    def of_words(cls, width: int) -> "Windows":
        return cls(width, bytes.split, b" ".join, word_hashes)

    def anchor_widths(self) -> list[int]:
        """Return anchor widths in ascending order. Short anchors yield fewer spans; long ones are more selective."""
        return sorted(
            {max(1, 2 * self.width // 5), self.width - self.width // 8, self.width}
        )

    def cut(self, tokens: Sequence, start: int, n_windows: int) -> bytes:
        return self.join(tokens[start : start + n_windows + self.width - 1])


@dataclass(frozen=True)
class CandidateSpans:
    """Spans that may contain a duplicate window. Positions are zero-based token offsets."""

    suspects: DataFrame
    """One row per document with candidates: ``doc_id`` and the arrays ``anchors``, ``starts`` and ``n_windows``."""
    occurrences: DataFrame
    """One row per span occurrence: ``anchor``, ``doc_id``, ``start`` and ``text``."""
    distinct: DataFrame
    """The first occurrence of each text, its number of ``copies``, and whether it was split further (``recut``)."""

    def shards(self) -> DataFrame:
        """Partition the distinct spans by anchor and sort them by anchor and position.

        These spans contain the first occurrence of every candidate window.
        """
        final_spans = self.distinct.where("NOT recut").select(
            "anchor", "doc_id", "start", "text"
        )
        return final_spans.repartition("anchor").sortWithinPartitions(
            "anchor", "doc_id", "start"
        )


def find_candidate_spans(
    corpus: DataFrame, windows: Windows, per_anchor: int = SPANS_PER_ANCHOR
) -> CandidateSpans:
    """Find candidate duplicate spans in a corpus with a unique ``doc_id`` and a binary ``text`` column."""
    min_width, *longer_widths = windows.anchor_widths()
    candidates = stored(_find_repeated_anchors(corpus, windows, min_width), "suspects")
    spans = map_batches(
        corpus.join(candidates, "doc_id"),
        partial(_extract_spans, windows),
        _SPAN_SCHEMA,
    )
    occurrences, distinct = [], []
    for next_width in [*longer_widths, None]:
        occurrences.append(stored(spans, "stretches"))
        deduped = stored(_deduplicate_spans(occurrences[-1]), "distinct_stretches")
        skewed_anchors = (
            _find_skewed_anchors(deduped, per_anchor) if next_width else None
        )
        if skewed_anchors is None:
            distinct.append(deduped.selectExpr("*", "false AS recut"))
            break
        skewed_spans = lookup(deduped, skewed_anchors, "anchor", "left_semi")
        distinct.append(
            lookup(deduped, skewed_anchors, "anchor", "left_anti").selectExpr(
                "*", "false AS recut"
            )
        )
        distinct.append(skewed_spans.selectExpr("*", "true AS recut"))
        spans = map_batches(
            skewed_spans.select("doc_id", "start", "text"),
            partial(_resplit_spans, windows, next_width),
            _SPAN_SCHEMA,
        )
    return CandidateSpans(candidates, union_all(*occurrences), union_all(*distinct))


def _find_repeated_anchors(
    corpus: DataFrame, windows: Windows, anchor_width: int
) -> DataFrame:
    """Return, per document, the positions of spans whose anchor occurs more than once in the corpus.

    Once a task has seen an anchor twice, it is a known duplicate (``settled``). Further occurrences are salted to
    spread hot keys across partitions.
    """
    schema = "anchor bigint, doc_id bigint, start int, n_windows int, settled boolean"
    anchor_count_expr = "count(*) OVER (PARTITION BY if(settled, xxhash64(doc_id, start), anchor)) AS company"
    return (
        map_batches(corpus, partial(_anchor_rows, windows, anchor_width), schema)
        .selectExpr("*", anchor_count_expr)
        .where("settled OR company > 1")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, n_windows, anchor))) AS found"
            )
        )
        .selectExpr(
            "doc_id",
            "found.anchor AS anchors",
            "found.start AS starts",
            "found.n_windows AS n_windows",
        )
    )


def _deduplicate_spans(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy("anchor", "text")
        .agg(
            F.expr("min(struct(doc_id, start)) AS earliest"),
            F.expr("count(*) AS copies"),
        )
        .select("anchor", "earliest.doc_id", "earliest.start", "text", "copies")
    )


def _find_skewed_anchors(distinct_spans: DataFrame, per_anchor: int) -> JoinSide | None:
    skewed = JoinSide.of(
        distinct_spans.groupBy("anchor")
        .count()
        .where(f"count > {per_anchor}")
        .select("anchor")
    )
    return skewed if skewed.table.count() else None


def _anchor_rows(windows: Windows, anchor_width: int, batches: Batches):
    for block in split_batches(batches, _BLOCK_BYTES):
        row, anchor, start, n_windows = _compute_anchors(
            block["text"].to_pylist(), windows, anchor_width
        )
        order = np.argsort(anchor)
        is_known_duplicate = np.zeros(len(anchor), bool)
        is_known_duplicate[order[2:]] = anchor[order[2:]] == anchor[order[:-2]]
        yield anchor, block["doc_id"].to_numpy()[
            row
        ], start, n_windows, is_known_duplicate


def _extract_spans(windows: Windows, batches: Batches):
    for block in split_batches(batches, _EXTRACT_BLOCK_BYTES):
        spans = []
        for doc_id, text, *span_arrays in iter_rows(block):
            tokens = windows.split(text)
            spans += [
                (anchor, doc_id, start, windows.cut(tokens, start, n))
                for anchor, start, n in zip(*span_arrays)
            ]
        yield rows_to_columns(spans)


def _resplit_spans(windows: Windows, anchor_width: int, batches: Batches):
    for block in split_batches(batches, _EXTRACT_BLOCK_BYTES):
        texts = block["text"].to_pylist()
        tokens = [windows.split(text) for text in texts]
        row, anchor, start, n_windows = _compute_anchors(texts, windows, anchor_width)
        spans = [
            windows.cut(tokens[i], pos, n)
            for i, pos, n in zip(row.tolist(), start.tolist(), n_windows.tolist())
        ]
        yield anchor, block["doc_id"].to_numpy()[row], block["start"].to_numpy()[
            row
        ] + start, spans


def _compute_anchors(
    texts: list[bytes], windows: Windows, anchor_width: int
) -> list[np.ndarray]:
    """Return parallel arrays with the text index, anchor, start offset and window count of each span."""
    results = []
    hashes_per_window = windows.width - anchor_width + 1
    for chunk in split_by_weight([len(text) for text in texts], _CACHED_BYTES):
        encoded = [windows.numbers(windows.split(text)) for text in texts[chunk]]
        offsets = lengths_to_offsets([len(values) for values in encoded])
        hashes = window_hashes(np.concatenate(encoded), anchor_width)
        minimizers = window_minima(hashes, hashes_per_window)
        start = _find_span_starts(hashes, minimizers, offsets, hashes_per_window)
        row = np.searchsorted(offsets, start, "right") - 1
        n_windows = np.minimum(
            np.diff(start, append=len(minimizers)),
            offsets[row + 1] - windows.width + 1 - start,
        )
        columns = (
            row + chunk.start,
            minimizers[start].view(np.int64),
            start - offsets[row],
            n_windows,
        )
        results.append([column[n_windows > 0] for column in columns])
    return [np.concatenate(column) for column in zip(*results)]


def _find_span_starts(
    hashes: np.ndarray,
    minimizers: np.ndarray,
    text_starts: np.ndarray,
    hashes_per_window: int,
) -> np.ndarray:
    """Return the offsets at which a text begins, the anchor changes, or the anchor moves to its next occurrence."""
    is_boundary = np.ones(len(minimizers), bool)
    is_boundary[1:] = minimizers[1:] != minimizers[:-1]
    is_boundary[text_starts[text_starts < len(minimizers)]] = True
    starts = np.flatnonzero(
        is_boundary | np.roll(hashes[: len(minimizers)] == minimizers, 1)
    )
    # In periodic text the anchor recurs at every step. Keep the first recurrence to detect the duplicate,
    # then only one per ``hashes_per_window`` positions.
    is_repeat = ~is_boundary[starts]
    is_redundant = (
        is_repeat
        & np.roll(is_repeat, 1)
        & (starts // hashes_per_window == np.roll(starts, 1) // hashes_per_window)
    )
    return starts[~is_redundant]
