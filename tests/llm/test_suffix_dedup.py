import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from postsieve.llm.stretches import Windows, find_candidate_spans
from postsieve.llm.suffix_dedup import SuffixArray, remove_repeated_bytes
from tests.llm.support import (
    collect_by_id,
    build_corpus,
    create_documents_df,
    generate_prose,
    make_rows_with_duplicates,
    remove_repeated_spans,
)

BYTE_FRAGMENTS = st.sampled_from(
    [b"\x00", b"\xff", b"a", b"b", b"ab" * 9, b"\x00" * 9, b"b" * 15]
)


@hypothesis_settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.binary() | st.lists(BYTE_FRAGMENTS, max_size=30).map(b"".join),
    st.integers(1, 200),
)
def test_two_stage_suffix_sort_matches_naive_sort(data, depth):
    suffix_array = SuffixArray(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffix_array.order]
    assert sorted(suffix_array.order) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert suffix_array.common_prefixes().tolist() == expected_lcp


@pytest.mark.parametrize(("length", "cramped"), [(100, False), (100, True), (12, True)])
def test_byte_dedup_matches_reference(spark, settings, length, cramped):
    options = {}
    if cramped:
        options = {"per_anchor": 2}
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
            }
        )
    rows = make_rows_with_duplicates()
    encoded = {doc_id: text.encode() for doc_id, text in build_corpus(rows).items()}
    expected = {
        doc_id: (doc_id, len(encoded[doc_id]), removed_spans, bytes(retained_bytes))
        for doc_id, (removed_spans, retained_bytes) in remove_repeated_spans(
            encoded, length
        ).items()
    }
    assert (
        collect_by_id(
            remove_repeated_bytes(create_documents_df(spark, rows), length, **options)
        )
        == expected
    )


def test_boilerplate_line_does_not_cause_shard_skew(spark):
    boilerplate = "Subscribe to our newsletter for more stories like this one."
    docs = create_documents_df(
        spark,
        [
            (
                n,
                f"{generate_prose(n, 30)} {boilerplate} {generate_prose(-n - 1000, 30)}",
            )
            for n in range(300)
        ],
    )
    corpus_df = docs.selectExpr("doc_id", "binary(text) AS text")
    shards_df = find_candidate_spans(
        corpus_df, Windows.of_bytes(100), per_anchor=20
    ).shards()
    assert (
        0
        < max(row["count"] for row in shards_df.groupBy("anchor").count().collect())
        <= 20
    )


def test_candidate_span_count_is_bounded_for_long_single_byte_run(spark):
    corpus_df = create_documents_df(spark, [(1, "a" * 1_000_000)]).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    assert (
        find_candidate_spans(corpus_df, Windows.of_bytes(100)).occurrences.count()
        < 20_000
    )
