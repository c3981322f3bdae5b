"""Removal of repeated passages of words with sharded Aho-Corasick automata.

Recurring passages are confirmed word for word, each with the place where it first occurs. Then all documents are
streamed through automata. A shard of documents gets the automaton of those passages that can repeat in it, so no
automaton grows with the corpus and each document is read by few of them. An automaton's letters are whole words,
and long passages enter it in overlapping pieces, so neither a long word nor a copy of a long text makes it deep.

Words are compared unchanged, and the white space between them is ignored. A text shorter than the window stays
whole. Other odd rows are read as ``corpus`` says, so a repeated row does not repeat itself.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress, count, groupby, repeat
from operator import itemgetter

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.batches import (
    Batches,
    split_batches,
    rows_to_columns,
    map_batches,
    split_by_weight,
    iter_rows,
    find_true_runs,
    align_batches_by_key,
)
from postsieve.llm.corpus import stored, select_texts
from postsieve.llm.stretches import (
    SPANS_PER_ANCHOR,
    CandidateSpans,
    Windows,
    find_candidate_spans,
)
from postsieve.scale.joins import lookup

_SHARD_BYTES = 2**17
# This limit keeps the number of distinct words below the number of code points available to encode them.
_AUTOMATON_BYTES = 2**21
# Automata are freed recursively, which overflows the stack for keys of around 100,000 symbols.
_PASSAGE_WORDS = 2**12
_PART_SCHEMA = (
    "doc_id bigint, start int, passage binary, first_doc bigint, first_start int"
)
_DOCUMENT_PASSAGES_SCHEMA = "doc_id bigint, passages array<binary>, first_docs array<bigint>, first_starts array<int>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, per_anchor: int = SPANS_PER_ANCHOR
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier, ordered by document ID and then position.

    Returns one row per document: ``doc_id``, ``n_words``, the maximal ``removed`` word ranges (``start``, exclusive
    ``end``) and the ``kept`` words, joined by single spaces.
    """
    corpus = select_texts(docs).selectExpr("doc_id", "binary(text) AS text")
    spans = find_candidate_spans(corpus, Windows.of_words(window), per_anchor)
    parts = _find_repeated_parts(spans, window).repartition("doc_id")
    sorted_parts = parts.sortWithinPartitions(
        "doc_id", "first_doc", F.col("first_start") - F.col("start"), "start"
    )
    doc_passages = map_batches(
        sorted_parts,
        partial(_merge_parts_by_document, _PASSAGE_WORDS),
        _DOCUMENT_PASSAGES_SCHEMA,
    )
    schema = "doc_id bigint, n_words bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    rewritten = map_batches(
        corpus.join(stored(doc_passages, "passages"), "doc_id", "left"),
        _rewrite_batches,
        schema,
    )
    return rewritten.withColumn("kept", F.col("kept").cast("string"))


def _find_repeated_parts(spans: CandidateSpans, window: int) -> DataFrame:
    """Return verified passage parts and their first positions, keyed by each document that must be scanned for them.

    A part is either an entire duplicated span or a substring shared by different spans.
    """
    join_key = "xxhash64(anchor, text) AS key"
    duplicated_spans = spans.distinct.where("copies > 1").selectExpr(
        join_key, "text AS passage", "doc_id AS first_doc", "start AS first_start"
    )
    full_matches = (
        lookup(
            spans.occurrences.selectExpr(join_key, "doc_id", "start"),
            duplicated_spans,
            "key",
            "inner",
        )
        .where("doc_id != first_doc OR start != first_start")
        .select("doc_id", "start", "passage", "first_doc", "first_start")
    )
    partial_matches = map_batches(
        spans.shards(), partial(_verify_candidates, window), _PART_SCHEMA
    )
    return stored(full_matches, "copied_parts").union(
        stored(partial_matches, "shared_parts")
    )


def _verify_candidates(window: int, batches: Batches):
    for shard in align_batches_by_key(batches, "anchor"):
        by_anchor = (list(rows) for _, rows in groupby(iter_rows(shard), itemgetter(0)))
        yield rows_to_columns(
            part
            for rows in by_anchor
            if len(rows) > 1
            for part in _find_shared_parts(rows, window)
        )


def _find_shared_parts(spans: list[tuple], window: int) -> Iterator[tuple]:
    """Yield the parts of one anchor's spans that occurred earlier, merging consecutive windows with the same source."""
    first_positions = {}
    for _, doc_id, start, text in spans:
        words = tuple(text.split())
        sources = []
        for offset in range(len(words) - window + 1):
            first_doc, first_start = first_positions.setdefault(
                words[offset : offset + window], (doc_id, start + offset)
            )
            sources.append((first_doc, first_start - offset))
        for (first_doc, source_start), run in groupby(
            range(len(sources)), sources.__getitem__
        ):
            if (first_doc, source_start) != (doc_id, start):
                offsets = list(run)
                passage = b" ".join(words[offsets[0] : offsets[-1] + window])
                yield doc_id, start + offsets[
                    0
                ], passage, first_doc, source_start + offsets[0]


def _merge_parts_by_document(max_words: int, batches: Batches):
    for batch in align_batches_by_key(batches, "doc_id"):
        by_document = groupby(iter_rows(batch), itemgetter(0))
        merged = (
            (doc_id, set(_merge_overlapping_parts(parts, max_words)))
            for doc_id, parts in by_document
        )
        yield rows_to_columns(
            (doc_id, *zip(*sorted(passages))) for doc_id, passages in merged
        )


def _merge_overlapping_parts(
    parts: Iterable[tuple], max_words: int
) -> Iterator[tuple[bytes, int, int]]:
    """Merge overlapping parts with the same source alignment into one passage, which needs far fewer automaton nodes."""
    chunks = []
    first_position = None
    alignment = None
    end = 0
    for _, start, passage, first_doc, first_start in parts:
        if (
            (first_doc, first_start - start) != alignment
            or start > end
            or first_start > first_position[1] + max_words
        ):
            if chunks:
                yield b" ".join(chunks), *first_position
            chunks = []
            first_position = (first_doc, first_start)
            alignment = (first_doc, first_start - start)
            end = start
        for remainder in passage.split(b" ", end - start)[end - start :]:
            chunks.append(remainder)
            end += remainder.count(b" ") + 1
    yield b" ".join(chunks), *first_position


def _rewrite_batches(batches: Batches):
    for shard in split_batches(batches, _SHARD_BYTES):
        documents, first_positions = [], {}
        for doc_id, text, passages, first_docs, first_starts in iter_rows(shard):
            documents.append(_Document(doc_id, text))
            for passage, position in zip(
                passages or (), zip(first_docs or (), first_starts or ())
            ):
                # The passage may have an even earlier occurrence inside other spans.
                first_positions[passage] = min(
                    position, first_positions.get(passage, position)
                )
        for automaton in _build_automata(first_positions):
            for document in documents:
                document.mark_repeats(automaton)
        yield rows_to_columns(document.result() for document in documents)


class _Automaton:
    """Word-level Aho-Corasick matcher. Each passage word maps to one symbol; out-of-vocabulary words map to NUL."""

    def __init__(self, first_positions: list[tuple[bytes, tuple[int, int]]]):
        passages = [passage.split() for passage, _ in first_positions]
        self._letters = dict(
            zip(dict.fromkeys(chain.from_iterable(passages)), map(chr, count(1)))
        )
        self._machine = ahocorasick.Automaton()
        for words, (_, first_position) in zip(passages, first_positions):
            self._machine.add_word(self._spelled(words), (len(words), first_position))
        self._machine.make_automaton()

    def occurrences(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield the start and exclusive end of each match, with the position of the passage's first occurrence."""
        for last_index, (length, first_position) in self._machine.iter(
            self._spelled(words)
        ):
            yield last_index + 1 - length, last_index + 1, first_position

    def _spelled(self, words: list[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat("\0")))


def _build_automata(
    first_positions: dict[bytes, tuple[int, int]],
) -> Iterator[_Automaton]:
    entries = list(first_positions.items())
    for chunk in split_by_weight(
        [len(passage) for passage in first_positions], _AUTOMATON_BYTES
    ):
        yield _Automaton(entries[chunk])


class _Document:
    def __init__(self, doc_id: int, text: bytes):
        self._id = doc_id
        self._words = text.split()
        self._covered = None

    def mark_repeats(self, automaton: _Automaton) -> None:
        """Mark all but the first occurrence of each passage for removal."""
        for start, end, first_position in automaton.occurrences(self._words):
            if (self._id, start) > first_position:
                if self._covered is None:
                    self._covered = np.zeros(len(self._words), bool)
                self._covered[start:end] = True

    def result(self) -> tuple:
        if self._covered is None:
            return self._id, len(self._words), [], b" ".join(self._words)
        removed = list(
            zip(*(bounds.tolist() for bounds in find_true_runs(self._covered)))
        )
        return (
            self._id,
            len(self._words),
            removed,
            b" ".join(compress(self._words, (~self._covered).tolist())),
        )
