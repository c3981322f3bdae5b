import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postsieve.llm import trigram_scores, word_windows
from postsieve.llm.batches import lengths_to_offsets
from postsieve.llm.hashing import span_hashes
from tests.llm.support import (
    collect_by_id,
    build_corpus,
    create_documents_df,
    generate_prose,
)
from tests.llm.test_ngram_scores import ROWS, count_ngrams, reference_score

# Synthetic skew: one bigram, one trigram and one duplicate group each account for a large share of all words.
SKEWED_ROWS = [
    *(
        (200 + n, " ".join(f"hot pair w{n * index % 997}" for index in range(100)))
        for n in range(30)
    ),
    *((300 + n, "same " * 3000) for n in range(2)),
    *((400 + n, generate_prose(7, 12)) for n in range(500)),
    (1000, "x" * 100_000 + " é\0 hot pair"),
    (1001, "hot pair " + "x" * 100_000 + " é\0 " + "x" * 100_001),
]


@pytest.fixture
def shuffles(monkeypatch):
    """Capture the DataFrame of packed windows passed to `_sharded` for each part."""
    captured_dfs = []
    original_sharded = trigram_scores._sharded
    monkeypatch.setattr(
        trigram_scores,
        "_sharded",
        lambda df, shards: captured_dfs.append(df) or original_sharded(df, shards),
    )
    return captured_dfs


@pytest.mark.parametrize("parts, windows_per_hash_join", [(2, 2**21), (1, 1)])
def test_scores_match_reference_without_partition_skew(
    spark, monkeypatch, shuffles, parts, windows_per_hash_join
):
    monkeypatch.setattr(trigram_scores, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(trigram_scores, "_WINDOWS_PER_HASH_JOIN", windows_per_hash_join)
    corpus = build_corpus(ROWS + SKEWED_ROWS)
    corpus_counts = Counter()
    for text in corpus.values():
        corpus_counts.update(count_ngrams(text, 3))
    docs = create_documents_df(spark, ROWS + SKEWED_ROWS).selectExpr(
        "*", "1 AS shard", "2 AS w2", "3 AS word"
    )
    actual = collect_by_id(trigram_scores.score_held_out(docs, parts))
    assert actual.keys() == corpus.keys()
    for doc_id, text in corpus.items():
        doc_counts = count_ngrams(text, 3)
        matches, total = reference_score(
            text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], 3
        )
        perplexity = (
            pytest.approx(10 ** (-total / doc_counts[()])) if doc_counts else None
        )
        assert actual[doc_id] == (
            doc_id,
            doc_counts[()],
            matches,
            pytest.approx(total),
            perplexity,
        )

    packs_per_shard = [
        count for _, count in shuffles[0].groupBy("shard").count().collect()
    ]
    assert len(packs_per_shard) == 8 and max(packs_per_shard) < 1.5 * np.median(
        packs_per_shard
    )
    windows_per_shard = [
        count
        for _, count in trigram_scores._unpack_windows(shuffles[0])
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(windows_per_shard) == 8 and max(windows_per_shard) < 1.5 * np.median(
        windows_per_shard
    )


def test_pack_size_is_bounded_and_frequent_word_limit_does_not_affect_scores(
    spark, monkeypatch, shuffles
):
    rows = [(n, generate_prose(n, 300)) for n in range(100)] + [
        (100, generate_prose(100, 40_000))
    ]
    scores = collect_by_id(
        trigram_scores.score_held_out(create_documents_df(spark, rows), parts=1)
    )
    n_packs, max_pack_size = (
        shuffles[0].selectExpr("count(*)", "max(size(doc_id))").first()
    )
    assert sum(row.n_words for row in scores.values()) == 70_000
    assert n_packs < 700 and max_pack_size <= word_windows.PACK_WINDOWS

    monkeypatch.setattr(trigram_scores, "_FREQUENT_WORDS", 10)
    assert (
        collect_by_id(
            trigram_scores.score_held_out(create_documents_df(spark, rows), parts=1)
        )
        == scores
    )


@pytest.mark.parametrize(
    "count_table",
    [trigram_scores._build_count_table, trigram_scores._build_count_table_in_memory],
)
def test_count_table_contains_only_ngrams_repeated_within_a_shard(
    spark, monkeypatch, count_table
):
    monkeypatch.setattr(trigram_scores, "PACK_WINDOWS", 3)
    packs = [
        (0, [5, -1, 7, 5, 2]),
        (0, [5] * 7 + [7, 9]),
        (1, [5]),
        (2, [1, 2, 3, 3]),
        (3, [4, 4, 4]),
    ]
    counts_df = count_table(
        spark.createDataFrame(packs, "shard int, key_w2w3 array<bigint>"), "w2w3"
    )
    assert sorted(counts_df.collect()) == [(0, 5, 9), (0, 7, 2), (2, 3, 2), (3, 4, 3)]


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(0, 3))
def test_count_occurrences_matches_naive_count(keys, n_copies):
    keys = keys + keys[::2] * n_copies
    assert word_windows._count_occurrences(np.array(keys, np.uint64)).tolist() == [
        keys.count(key) for key in keys
    ]


def test_null_and_blank_texts_score_zero(spark):
    scores_df = trigram_scores.score_held_out(
        create_documents_df(spark, [(1, None), (2, ""), (3, " \n")]), parts=1
    )
    assert sorted(scores_df.collect()) == [
        (n, 0, [0, 0, 0, 0], 0.0, None) for n in (1, 2, 3)
    ]


def test_three_count_tables_are_aggregated_and_joined_with_one_shuffle(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    windows_df = trigram_scores.map_batches(
        spark.range(1), lambda batches: (), trigram_scores.WINDOW_SCHEMA
    )
    hot_counts_df = spark.range(1).selectExpr("id AS ngram", "id AS count")
    joined_df = trigram_scores._with_counts(
        trigram_scores._sharded(windows_df, 8), hot_counts_df, "shuffle_hash"
    )
    plan_nodes = re.findall(
        r"[+:]- (?:\*\(\d+\) )?(\w+)",
        joined_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert [plan_nodes.count(node) for node in ("Exchange", "ShuffledHashJoin")] == [
        1,
        3,
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"b", b"12345678"]), min_size=1).map(
            b"".join
        )
    )
)
def test_span_hashes_match_iff_spans_are_equal(spans):
    offsets = lengths_to_offsets([len(span) for span in spans])
    hashes = span_hashes(
        np.frombuffer(b"".join(spans), np.uint8), offsets[:-1], offsets[1:]
    ).tolist()
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))
