"""Mixing a corpus to target weights when each document belongs to several domains in part.

A classifier fitted on a labelled table gives each document its posterior over the domains. Every document then gets
a sampling rate, such that the expected tokens of each domain, the sum of rate x tokens x posterior, meet its target.
Tokens are words. Everything runs on built-in functions.

A document without words has equal posteriors and the rate 0. Labels that are null, name no target or lead to no
document with words are ignored. A domain without any example is left out, and the other weights are scaled up. If no
domain with a weight has one, nothing tells wanted text from other text: all posteriors and all rates are equal, and
by default the corpus stays whole. Both cases are logged. Other odd rows are read as ``corpus`` says.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs, literal, is_in, string_array
from postsieve.llm.corpus import stored, select_texts, replicate_documents, words

log = logging.getLogger(__name__)

# Words are hashed into this many buckets, which bounds the model.
NUM_BUCKETS = 2**16
# The share of a domain's word distribution that is spread evenly over all buckets.
SMOOTHING = 0.2
_STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class Mixture:
    domains: list[str]
    rates: DataFrame
    """Per document: ``doc_id``, ``n_tokens``, ``posteriors`` by domain, ``rate``, and the ``copies`` drawn from it."""
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    """What the rates give. It misses the targets only where the corpus or ``max_rate`` leaves no way to meet them."""


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    *,
    tokens: float | None = None,
    max_rate: float = 4.0,
    examples_per_domain: int = 1000,
    tolerance: float = 1e-3,
    max_steps: int = 200,
    seed: int = 0,
) -> Mixture:
    """Fit the rates that give each domain its share of ``weights``.

    ``labels`` has ``doc_id`` and ``domain``. The classifier learns from at most ``examples_per_domain`` of them, picked
    by hash; posteriors and totals cover every document. ``tokens`` is the size of the mix, by default the most that
    neither exceeds the corpus nor needs a rate above ``max_rate``. Fitting ends once every total is within
    ``tolerance`` times that size of its target, or no longer moves.
    """
    if (
        not weights
        or min(weights.values()) < 0
        or not sum(weights.values())
        or max_rate <= 0
    ):
        raise ValueError(
            "Weights must not be negative or all zero, and max_rate must be positive."
        )
    corpus = select_texts(docs)
    counts = _count_words(corpus, labels, list(weights), examples_per_domain)
    sizes = dict(counts.groupBy("domain").sum("count").collect())
    if unseen := [
        domain for domain, weight in weights.items() if weight and domain not in sizes
    ]:
        log.warning(
            "No labelled document shows the domains %s, so their weights are ignored.",
            ", ".join(unseen),
        )
    if not any(weights[domain] for domain in sizes):
        log.warning(
            "No domain with a weight is left, so all documents get the same rate."
        )
        counts, sizes, weights = (
            counts.limit(0),
            dict.fromkeys(weights, 1),
            dict.fromkeys(weights, 1),
        )
    domains = [domain for domain in weights if domain in sizes]
    word_weights = _fit_word_weights(
        counts, {domain: sizes[domain] for domain in domains}
    )
    members = stored(
        _compute_posteriors(corpus, word_weights, len(domains)), "posteriors"
    )
    supply = _domain_totals(members.withColumn("rate", F.lit(1.0)), len(domains))
    shares = np.array([weights[domain] for domain in domains], float)
    shares /= shares.sum()
    if tokens is None:
        tokens = min(
            [supply.sum(), *(max_rate * supply[shares > 0] / shares[shares > 0])]
        )
    fitted, expected = _fit_rates(
        members, supply, tokens * shares, max_rate, tolerance, max_steps
    )
    uniform = f"shiftrightunsigned(xxhash64(doc_id, {seed}), 11) / {2**53}"
    rates = fitted.selectExpr(
        "doc_id",
        "n_tokens",
        f"map_from_arrays({string_array(domains)}, posteriors) AS posteriors",
        "rate",
        f"int(floor(rate + {uniform})) AS copies",
    )
    return Mixture(
        domains,
        rates,
        *(
            dict(zip(domains, totals.tolist()))
            for totals in (tokens * shares, expected)
        ),
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each document as many times as it was drawn, with all its columns."""
    return replicate_documents(docs, mixture.rates.where("copies != 1"))


def _explode_word_buckets(docs: DataFrame, keep: str) -> DataFrame:
    """One row per word, or one with a null bucket for a text without words."""
    return docs.selectExpr(keep, f"explode_outer({words('text')}) AS word").selectExpr(
        keep, f"if(word IS NULL, NULL, xxhash64(word) & {NUM_BUCKETS - 1}) AS bucket"
    )


def _count_words(
    corpus: DataFrame, labels: DataFrame, wanted: list[str], per_domain: int
) -> DataFrame:
    """The ``count`` of words per ``domain`` and ``bucket`` in the examples."""
    named = labels.selectExpr("doc_id", "string(domain) AS domain").where(
        is_in("domain", wanted)
    )
    known = named.join(corpus, "doc_id", "left_semi")
    # One example from each of a fixed number of hash slots: a bounded sample for which no domain is ever gathered.
    slots = known.groupBy("domain", F.expr(f"pmod(xxhash64(doc_id), {per_domain})"))
    examples = slots.agg(F.expr("min_by(doc_id, xxhash64(doc_id)) AS doc_id")).select(
        "doc_id", "domain"
    )
    sample = corpus.join(F.broadcast(examples), "doc_id")
    return stored(
        _explode_word_buckets(sample, "domain")
        .dropna()
        .groupBy("domain", "bucket")
        .count(),
        "domain_words",
    )


def _fit_word_weights(counts: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Multinomial naive Bayes: per ``bucket``, each domain's log-likelihood ratio to an unseen word, as ``w0``..."""
    odds = (1 - SMOOTHING) / SMOOTHING * NUM_BUCKETS
    ratios = (
        f"log1p({odds / size!r}D * sum(if(domain = {literal(domain)}, count, 0))) AS w{n}"
        for n, (domain, size) in enumerate(sizes.items())
    )
    return counts.groupBy("bucket").agg(*exprs(*ratios))


def _compute_posteriors(
    corpus: DataFrame, word_weights: DataFrame, n_domains: int
) -> DataFrame:
    """Words are not independent, so their evidence is taken to grow with the root of their number."""
    evidence = ", ".join(
        f"coalesce(sum(w{n}), 0) / sqrt(greatest(count(bucket), 1))"
        for n in range(n_domains)
    )
    return (
        _explode_word_buckets(corpus, "doc_id")
        .join(F.broadcast(word_weights), "bucket", "left")
        .groupBy("doc_id")
        .agg(*exprs("count(bucket) AS n_tokens", f"array({evidence}) AS scores"))
        .selectExpr(
            "doc_id",
            "n_tokens",
            "transform(scores, score -> exp(score - array_max(scores))) AS odds",
        )
        .selectExpr("*", "aggregate(odds, 0D, (total, odd) -> total + odd) AS total")
        .selectExpr(
            "doc_id", "n_tokens", "transform(odds, odd -> odd / total) AS posteriors"
        )
    )


def _domain_totals(members: DataFrame, n_domains: int) -> np.ndarray:
    totals = (
        f"coalesce(sum(rate * n_tokens * posteriors[{n}]), 0)" for n in range(n_domains)
    )
    return np.array(members.selectExpr(*totals).first(), float)


def _fit_rates(
    members: DataFrame,
    supply: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Minimise the sum of (total - target)**2 / supply over the domains, by projected gradient descent.

    With rates measured in tokens, this gradient has the Lipschitz constant 1, so the step is 1. The rates stay with
    their rows; a step sends out one number per domain and gets one back.
    """
    start = min(targets.sum() / max(supply.sum(), 1), max_rate)
    members = members.withColumn(
        "rate", F.when(F.col("n_tokens") > 0, float(start)).otherwise(0.0)
    )
    totals = start * supply
    slack = tolerance * targets.sum()
    for step in range(1, max_steps + 1):
        if np.abs(totals - targets).max() <= slack:
            break
        members = members.withColumn(
            "rate",
            _apply_gradient_step((targets - totals) / np.maximum(supply, 1), max_rate),
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            members = stored(members, "rates")
        before = totals
        totals = _domain_totals(members, len(supply))
        if np.abs(totals - before).max() <= slack / 100:
            break
    if np.abs(totals - targets).max() > slack:
        log.warning(
            "The closest mix has %s tokens by domain, not %s.",
            totals.round(),
            targets.round(),
        )
    return members, totals


def _apply_gradient_step(shortfalls: Sequence[float], max_rate: float) -> Column:
    """A rate moved against the gradient and clipped. Rounding hides the order in which the totals were summed."""
    move = " + ".join(
        f"posteriors[{n}] * {shortfall:.10e}D" for n, shortfall in enumerate(shortfalls)
    )
    return F.expr(
        f"least(greatest(rate + {move}, 0D), if(n_tokens > 0, double('{max_rate}'), 0D))"
    )
