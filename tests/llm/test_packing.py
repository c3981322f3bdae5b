import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postsieve.llm.packing import (
    BY_COPY,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
    replicate_chunks,
)
from postsieve.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    build_corpus,
    create_documents_df,
    generate_prose,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　.,'!_é漢😀—ſ",
    "  ",
    "word",
    "'s",
    "'ll",
    "42",
    "<|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_and_encoder(name: str) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(get_tokenizer_path(name)), Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit-decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@hypothesis_settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoder_with_word_cache_matches_tokenizer(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@hypothesis_settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_plan_matches_reference_best_fit(histogram):
    sequence_lengths = defaultdict(int)
    packed_counts = Counter()
    for slots in plan_slots(histogram, 24):
        assert slots.first_rank == packed_counts[slots.length]
        packed_counts[slots.length] += slots.count
        for n in range(slots.count):
            sequence_id = slots.first_sequence + n // slots.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == slots.offset + n % slots.per_sequence * slots.length
            )
            sequence_lengths[sequence_id] += slots.length
    assert packed_counts == histogram
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        list(packed_counts.elements()), 24
    )


def test_documents_round_trip_through_packed_sequences(spark):
    capacity = 64
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_prose(n, n % 40)) for n in range(200)),
        (300, generate_prose(1, 20_000)),
    ]
    rows += [(400 + n, " the" * n) for n in (capacity - 1, capacity, 2 * capacity - 1)]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            create_documents_df(spark, rows), get_tokenizer_path(), capacity
        ),
        capacity,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.orderBy("doc_id", "piece").collect()
    restored = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(restored[chunk.doc_id])
        assert chunk.length == capacity or chunk.piece == 0
        restored[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert restored == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in build_corpus(rows).items()
    }
    assert sorted(map(len, sequences.values())) == reference_best_fit(
        [chunk.length for chunk in chunks], capacity
    )


def test_packing_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks_df = spark.sql(
        "SELECT id doc_id, 0 piece, 5 length, 'r' rank, 's' slots, -1 AS offset FROM range(2)"
    )
    assert sorted(pack_chunks(chunks_df, 10).collect()) == [
        (0, 0, 5, "r", "s", 0, 0),
        (1, 0, 5, "r", "s", 5, 0),
    ]
    with pytest.raises(ValueError, match="from 1 to 4 tokens"):
        pack_chunks(chunks_df, 4)


def test_documents_are_packed_once_per_sampled_copy(spark):
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, [(n, " the" * 11) for n in range(42)]),
        get_tokenizer_path(),
        8,
    )
    edge_cases = [(1, 1), (2, 1), (40, None), (None, 2), (777, 2)]
    copy_counts_df = spark.createDataFrame(
        [(n, n % 4) for n in range(40)] + edge_cases, "doc_id bigint, copies int"
    )
    packed_df = pack_chunks(
        replicate_chunks(chunks_df.selectExpr("*", "'own' AS copies"), copy_counts_df),
        8,
        BY_COPY,
    )
    expected = [
        (n, copy, chunk_index, "own")
        for n in range(40)
        for copy in range(n % 4)
        for chunk_index in (0, 1)
    ]
    assert (
        sorted(packed_df.select("doc_id", "copy", "piece", "copies").collect())
        == expected
    )
    sequences = assemble_sequences(packed_df).collect()
    assert [len(row.ids) for row in sequences] == [8 * 4] * 90
    assert all(len(set(row.doc_ids)) == len(row.doc_ids) for row in sequences)
