"""Best-fit packing of documents into training sequences (Ding et al., "Fewer Truncations", ICML 2024).

Best-fit-decreasing treats pieces of one length alike, so it is planned on the histogram of lengths, whose size is
the capacity and not that of the corpus. Pieces then take the planned slots by their rank within their length.

A null or empty text is the end token alone. Pieces of equal length rank by id and then by piece. Bytes that are no
UTF-8 become U+FFFD. Other odd rows are read as ``corpus`` says; to pack a document several times, ``repeat_pieces``.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.batches import (
    Batches,
    binary_column,
    split_batches,
    lengths_to_offsets,
    map_batches,
)
from postsieve.llm.corpus import stored, select_texts, wrap_in_struct
from postsieve.llm.tokens import Encoder
from postsieve.scale.joins import lookup
from postsieve.scale.ordering import with_running_total

ID_TYPE = np.dtype("<u4")
BY_DOCUMENT = ("doc_id", "piece")
# All first copies of a length rank before the second ones, which spreads the copies of a piece over the sequences.
BY_COPY = ("copy", *BY_DOCUMENT)
_BLOCK_BYTES = 2**22


class SlotRange(NamedTuple):
    """Places for ``count`` equal pieces: ``per_sequence`` in a row from ``offset``, in consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and cut only those that exceed the capacity, the remainder first.

    Per piece: ``doc_id``, ``piece`` from 0, ``start`` in its document, ``length``, and ``ids`` as little-endian
    unsigned 32-bit numbers. The tokenizer file is read here and sent to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    corpus = select_texts(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        corpus, partial(_chunk_batches, definition, capacity, end_id), schema
    )


def replicate_chunks(pieces: DataFrame, draws: DataFrame) -> DataFrame:
    """Each piece as often as its document's ``copies`` in ``draws`` say, such as the rates of a mixture.

    So a document is tokenized once, however often it is drawn. ``copy`` counts from 0; place the result in the order
    ``BY_COPY``. A document with several rows in ``draws`` gets the most copies named, and one with none is left out.
    """
    copies = (
        draws.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    )
    repeated = (
        wrap_in_struct(pieces)
        .join(copies, "doc_id")
        .selectExpr("row", "explode(sequence(0, copies - 1)) AS copy")
    )
    return repeated.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def pack_chunks(
    pieces: DataFrame, capacity: int = 2048, order: Sequence[str] = BY_DOCUMENT
) -> DataFrame:
    """Set ``sequence_id`` and ``offset`` on rows with a ``length``. Equal lengths take slots in a unique ``order``."""
    rows = stored(pieces.select("length", *order, F.struct("*").alias("row")), "pieces")
    fitting = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    plan = plan_slots(dict(rows.groupBy(fitting).count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots = (
        pieces.sparkSession.createDataFrame(
            pa.table(dict(zip(SlotRange._fields, columns)))
        )
        .groupBy("length")
        .agg(F.expr("collect_list(struct(*)) AS choices"))
    )
    ranked = with_running_total(rows, ["length"], order, "1").withColumnRenamed(
        "total_before", "rank"
    )
    slot = "filter(choices, slots -> rank >= slots.first_rank AND rank < slots.first_rank + slots.count)[0] AS slots"
    sequence_id = F.expr(
        "slots.first_sequence + (rank - slots.first_rank) DIV slots.per_sequence"
    )
    offset = F.expr(
        "slots.offset + (rank - slots.first_rank) % slots.per_sequence * length"
    )
    placed = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        lookup(ranked, slots, "length", "inner")
        .selectExpr("*", slot)
        .select(placed.alias("row"))
        .select("row.*")
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Per sequence: ``sequence_id``, its ``ids`` without padding, and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    ordered = placed.groupBy("sequence_id").agg(parts)
    ids = "aggregate(parts.ids, binary(''), (head, ids) -> concat(head, ids)) AS ids"
    return ordered.selectExpr(
        "sequence_id", ids, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Best-fit-decreasing over counts of pieces by length. Sequences that are filled alike move as one range."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    sequences = _OpenSequences()
    sequences.add(capacity, range(sum(histogram.values())))
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            room, numbers = sequences.take_tightest(length)
            # A sequence that takes a piece is then the tightest, so it goes on until no more fit.
            each = min(room // length, count - rank)
            used = min(len(numbers), (count - rank) // each)
            plan.append(
                SlotRange(
                    length, rank, used * each, numbers.start, each, capacity - room
                )
            )
            sequences.add(room, numbers[used:])
            sequences.add(room - each * length, numbers[:used])
            rank += used * each
    return plan


class _OpenSequences:
    """Ranges of sequence numbers, by the room that each of their sequences has left."""

    def __init__(self):
        self._ranges: list[tuple[int, int, int]] = []

    def add(self, room: int, numbers: range) -> None:
        if room and numbers:
            insort(self._ranges, (room, numbers.start, numbers.stop))

    def take_tightest(self, length: int) -> tuple[int, range]:
        room, start, stop = self._ranges.pop(bisect_left(self._ranges, (length,)))
        return room, range(start, stop)


def _chunk_batches(definition: Broadcast, capacity: int, end_id: int, batches: Batches):
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for block in split_batches(batches, _BLOCK_BYTES):
        encoder = encoder or Encoder(definition.value)
        ids, bounds = encoder.encode(block["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype(ID_TYPE, copy=False)
        sizes = np.diff(bounds) + 1
        n_pieces = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), n_pieces)
        piece = np.arange(len(row)) - lengths_to_offsets(n_pieces)[row]
        end = sizes[row] - (n_pieces[row] - 1 - piece) * capacity
        length = np.minimum(end, capacity)
        packed = binary_column(ids, lengths_to_offsets(length) * ID_TYPE.itemsize)
        yield block["doc_id"].to_numpy()[row], piece, end - length, length, packed
