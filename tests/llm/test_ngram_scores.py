from collections import Counter
from math import log10

import pytest
import xxhash

from postsieve.llm import ngram_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    build_corpus,
    create_documents_df,
    get_physical_plan,
    generate_prose,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_prose(n, 2 * n, vocabulary=30)) for n in range(60)),
    (100, generate_prose(59, 118, vocabulary=30).upper()),
    (101, "only here " * 50),
    (102, generate_prose(1000, 30_000)),
]


def count_ngrams(text: str, order: int) -> Counter:
    """Count n-grams up to ``order``. The empty n-gram holds the total word count."""
    words = tuple(text.encode().lower().split())
    return Counter(
        words[end - n : end]
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def reference_score(text: str, get_count, order: int) -> tuple[list[int], float]:
    words = tuple(text.encode().lower().split())
    matches = [0] * (order + 1)
    log10_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        backoff = 1.0
        while ngram and not get_count(ngram):
            ngram, backoff = ngram[1:], backoff * 0.4
        matches[len(ngram)] += 1
        log10_score += log10(
            backoff
            * (
                get_count(ngram) / get_count(ngram[:-1])
                if ngram
                else 1 / (get_count(()) + 1)
            )
        )
    return matches, log10_score


@pytest.fixture
def many_blocks_and_partitions(monkeypatch, settings):
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(ngram_scores, "MAX_FREQUENT", 1000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})


@pytest.mark.parametrize("order", [1, 3])
def test_held_out_scores_match_reference(spark, many_blocks_and_partitions, order):
    corpus = build_corpus(ROWS)
    corpus_counts = Counter()
    for text in corpus.values():
        corpus_counts.update(count_ngrams(text, order))
    scores_by_id = collect_by_id(
        ngram_scores.score_held_out(create_documents_df(spark, ROWS), order)
    )
    assert scores_by_id.keys() == corpus.keys()
    for doc_id, text in corpus.items():
        doc_counts = count_ngrams(text, order)
        matches, log10_score = reference_score(
            text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], order
        )
        perplexity = (
            pytest.approx(10 ** (-log10_score / doc_counts[()])) if doc_counts else None
        )
        assert scores_by_id[doc_id] == (
            doc_id,
            doc_counts[()],
            matches,
            pytest.approx(log10_score),
            perplexity,
        )


@pytest.mark.parametrize(
    "training",
    [[], [(n, generate_prose(500 + n, 300, vocabulary=30)) for n in range(20)]],
)
def test_scores_match_reference_with_separate_training_corpus(
    spark, many_blocks_and_partitions, training
):
    counts = sum((count_ngrams(text, 4) for _, text in training), Counter())
    model = ngram_scores.count_ngrams(
        create_documents_df(spark, training), order=4, parts=2
    )
    scores_by_id = collect_by_id(
        ngram_scores.score(create_documents_df(spark, ROWS), model)
    )
    for doc_id, text in build_corpus(ROWS).items():
        matches, log10_score = reference_score(text, counts.__getitem__, 4)
        assert (scores_by_id[doc_id].matches, scores_by_id[doc_id].log10_score) == (
            matches,
            pytest.approx(log10_score),
        )


def test_count_table_has_one_row_per_ngram_with_backoff_counts(
    spark, many_blocks_and_partitions, monkeypatch
):
    monkeypatch.setattr(ngram_scores, "_ROWS_PER_HASH_TABLE", 1)
    counts = sum(
        (count_ngrams(text, 3) for text in build_corpus(ROWS).values()), Counter()
    )
    unigrams, _, trigrams = ngram_scores.count_ngrams(
        create_documents_df(spark, ROWS), min_count=2, parts=2
    )
    assert unigrams.rows.where("w1 = xxhash64('only')").first()["count"] == 50

    def hash_word(word: bytes) -> int:
        return int.from_bytes(xxhash.xxh64_digest(word, seed=42), signed=True)

    assert sorted(trigrams.rows.collect()) == sorted(
        (
            *map(hash_word, ngram),
            count,
            counts[ngram[:-1]],
            counts[ngram[1:]],
            counts[ngram[1:-1]],
        )
        for ngram, count in counts.items()
        if len(ngram) == 3 and count >= 2
    )


def test_frequent_ngrams_use_broadcast_join_and_rare_ngrams_use_shuffle_join(
    spark, many_blocks_and_partitions, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    (table,) = ngram_scores.count_ngrams(create_documents_df(spark, ROWS), order=1)
    frequent_df, rare_df = table.joined(
        table.rows.selectExpr("xxhash64(w1) AS ngram"), "count"
    )
    assert "hashpartitioning" not in get_physical_plan(frequent_df)
    assert "ShuffledHashJoin" in get_physical_plan(rare_df)
    frequent_counts, rare_counts = (
        [count for (count,) in df.collect()] for df in (frequent_df, rare_df)
    )
    assert max(rare_counts) <= table.n_words / 1000 < min(frequent_counts)
    assert sum(frequent_counts + rare_counts) == table.n_words
