import random
from collections import Counter
from math import log, sqrt

import numpy as np
import pytest
import xxhash

from postsieve.llm.mixing import NUM_BUCKETS, SMOOTHING, fit_mixture, resample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    build_corpus,
    create_documents_df,
)

DOMAINS = ("law", "sport", "code")


def get_domain(doc_id: int) -> str:
    return DOMAINS[(doc_id % 10 >= 6) + (doc_id % 10 >= 9)]


def generate_text(doc_id: int) -> str:
    """Generate text in which about a quarter of the words are domain-specific, so short texts are ambiguous."""
    rng = random.Random(doc_id)
    stems = [get_domain(doc_id), "any", "some", "each"]
    return " ".join(
        f"{rng.choice(stems)}{rng.randrange(20)}"
        for _ in range(rng.choice([2, 5, 60, 200]))
    )


ROWS = (
    [(n, generate_text(n)) for n in range(1000)]
    + EDGE_CASE_ROWS
    + [(5000, "law1 " * 50_000)]
)


@pytest.fixture
def labels(spark):
    valid_labels = [(n, get_domain(n)) for n in range(300)]
    edge_case_labels = [
        (0, "law"),
        (None, "law"),
        (1, None),
        (2, "no such target"),
        (777_777, "code"),
        (9001, "code"),
    ]
    return spark.createDataFrame(
        valid_labels + edge_case_labels, "doc_id bigint, domain string"
    )


def sum_tokens_by_domain(rows, domains) -> np.ndarray:
    return np.array(
        [
            sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
            for domain in domains
        ]
    )


def buckets_of(text: str) -> list[int]:
    return [
        xxhash.xxh64_intdigest(word, seed=42) % NUM_BUCKETS
        for word in text.encode().split()
    ]


def reference_posteriors(
    corpus: dict[int, str], examples: dict[int, str], slots_per_domain: int = 1000
) -> dict[int, dict]:
    """Compute naive Bayes posteriors in plain Python, training on the minimum-hash example per domain and slot."""
    hashes = {
        n: xxhash.xxh64_digest(n.to_bytes(8, "little", signed=True), seed=42)
        for n in examples
    }
    sorted_by_hash = sorted(
        ((int.from_bytes(digest, signed=True), n) for n, digest in hashes.items()),
        reverse=True,
    )
    counts = {domain: Counter() for domain in examples.values()}
    for (domain, _), doc_id in {
        (examples[n], id_hash % slots_per_domain): n for id_hash, n in sorted_by_hash
    }.items():
        counts[domain].update(buckets_of(corpus[doc_id]))
    totals = {domain: bucket_counts.total() for domain, bucket_counts in counts.items()}

    def likelihood(bucket: int, domain: str) -> float:
        return (1 - SMOOTHING) * counts[domain][bucket] / totals[
            domain
        ] + SMOOTHING / NUM_BUCKETS

    posteriors = {}
    for doc_id, buckets in zip(corpus, map(buckets_of, corpus.values())):
        log_likelihoods = np.array(
            [
                sum(log(likelihood(bucket, domain)) for bucket in buckets)
                for domain in counts
            ]
        )
        odds = np.exp(
            (log_likelihoods - log_likelihoods.max()) / sqrt(len(buckets) or 1)
        )
        posteriors[doc_id] = dict(zip(counts, odds / odds.sum()))
    return posteriors


def test_posteriors_match_reference_naive_bayes(spark, labels):
    mixture = fit_mixture(
        create_documents_df(spark, ROWS), labels, dict.fromkeys(DOMAINS, 1), max_steps=0
    )
    expected = reference_posteriors(
        build_corpus(ROWS), {n: get_domain(n) for n in range(300)} | {9001: "code"}
    )
    for doc_id, row in collect_by_id(mixture.rates).items():
        assert row.posteriors == pytest.approx(expected[doc_id])


def test_mixture_classifies_held_out_documents_and_meets_token_targets(spark, labels):
    docs_df = create_documents_df(spark, ROWS)
    weights = {"law": 2, "sport": 1, "code": 1, "never labelled": 4}
    mixture = fit_mixture(
        docs_df, labels, weights, tokens=60_000, examples_per_domain=25
    )
    rows_by_id = collect_by_id(mixture.rates)
    assert rows_by_id.keys() == build_corpus(ROWS).keys()
    assert mixture.domains == list(DOMAINS)
    held_out = [rows_by_id[n] for n in range(300, 1000) if rows_by_id[n].n_tokens >= 60]
    assert all(row.posteriors[get_domain(row.doc_id)] > 0.9 for row in held_out)
    assert any(0.4 < max(row.posteriors.values()) < 0.8 for row in rows_by_id.values())
    assert sum_tokens_by_domain(rows_by_id.values(), DOMAINS) == pytest.approx(
        [30_000, 15_000, 15_000], abs=60
    )
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1
        for row in rows_by_id.values()
    )
    assert sum(row.copies for row in rows_by_id.values()) == pytest.approx(
        sum(row.rate for row in rows_by_id.values()), rel=0.05
    )
    assert [rows_by_id[doc_id].rate for doc_id in (9001, 9002, 9003)] == [0, 0, 0]

    resampled_df = resample(docs_df, mixture)
    assert resampled_df.columns == docs_df.columns
    assert dict(resampled_df.groupBy("doc_id").count().collect()) == {
        n: row.copies for n, row in rows_by_id.items() if row.copies
    }


def test_infeasible_targets_converge_to_least_squares_optimum(spark, labels, caplog):
    mixture = fit_mixture(
        create_documents_df(spark, ROWS),
        labels,
        dict.fromkeys(DOMAINS, 1),
        tokens=45_000,
        max_rate=1.0,
    )
    rows = mixture.rates.where("n_tokens > 0").collect()
    posteriors = np.array(
        [[row.posteriors[domain] for domain in DOMAINS] for row in rows]
    )
    tokens = posteriors * np.array([[row.n_tokens] for row in rows])
    rates = np.zeros(len(rows))
    for _ in range(5000):
        rates = np.clip(
            rates + posteriors @ ((15_000 - rates @ tokens) / tokens.sum(axis=0)), 0, 1
        )
    assert sum_tokens_by_domain(rows, DOMAINS) == pytest.approx(
        rates @ tokens, rel=0.005
    )
    assert sum_tokens_by_domain(rows, DOMAINS) == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    assert "closest mix" in caplog.text

    # The loss is convex, so its tangent plane bounds the optimality gap over all feasible rates.
    residuals = sum_tokens_by_domain(rows, DOMAINS) - 15_000
    available_tokens = tokens.sum(axis=0)
    gradient = 2 * tokens @ (residuals / available_tokens)
    assert gradient @ (
        [row.rate for row in rows] - (gradient < 0).astype(float)
    ) < 0.01 * sum(residuals**2 / available_tokens)


def test_sampling_is_uniform_without_labels(spark, labels):
    mixture = fit_mixture(
        create_documents_df(spark, ROWS[:20]), labels.limit(0), {"law": 1, "code": 1}
    )
    assert {
        (row.posteriors["law"], row.rate, row.copies) for row in mixture.rates.collect()
    } == {(0.5, 1.0, 1)}


@pytest.mark.parametrize(
    "kept_labels",
    ["false", "domain IS NULL", "domain = 'no such target'", "domain = 'sport'"],
)
def test_keeps_all_documents_when_no_target_domain_has_examples(
    spark, labels, caplog, kept_labels
):
    weights = {"law": 9, "code": 1, "sport": 0}
    mixture = fit_mixture(
        create_documents_df(spark, ROWS[:50]),
        labels.where(kept_labels),
        weights,
        max_rate=1,
    )
    assert [row.copies for row in mixture.rates.collect()] == [1] * 50
    assert "shows the domains law, code" in caplog.text
    assert "all documents get the same rate" in caplog.text


@pytest.mark.parametrize("weights", [{}, {"law": 0}, {"law": 2, "code": -1}])
def test_rejects_invalid_weights(spark, labels, weights):
    with pytest.raises(ValueError, match="Weights"):
        fit_mixture(create_documents_df(spark, []), labels, weights)
