"""Score a corpus against its own trigram counts with Stupid Backoff, using co-partitioned count tables.

Each word is exploded into a window ``w1 w2 w3 w4``, and windows are hash-partitioned by ``w2 w3``. A partition then
contains all occurrences of its bigrams and of the trigrams that end or start with them, so three count tables can be
aggregated and joined back with a single shuffle. The trigram ending with the bigram gives the numerator for ``w3``; the
one starting with it determines whether the bigram count is the denominator for ``w4``. A word without a known trigram
needs one lookup in the unigram table. A document's score is the sum of these log terms.

Windows are packed into arrays for the shuffle and exploded into rows afterwards. To avoid skew, hot n-grams are counted
up front and broadcast-joined, and their windows are spread across partitions; see ``word_windows``.

Results, tokenization and edge-case handling match ``ngram_scores.score_held_out``, which supports any n-gram order and
materializes its count tables at the cost of shuffling four rows per word.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs
from postsieve.llm.batches import Batches, Columns, map_batches
from postsieve.llm.corpus import stored, select_texts
from postsieve.llm.ngram_scores import BACKOFF, MAX_FREQUENT
from postsieve.llm.word_windows import (
    PACK_WINDOWS,
    NGRAM_COUNT_SCHEMA,
    TEXT_BYTES_EXPR,
    W3_EXPR,
    WINDOW_COLUMNS,
    WINDOW_SCHEMA,
    packs,
    tally,
    tally_hot,
)

BLOCK_BYTES = 2**18
# An n-gram is hot from about 1/_HOT_SHARE of a partition's rows. Non-hot n-grams have at most twice that share.
_HOT_SHARE = 8
# Up to this size, a partition's keys and count tables are held in memory. Larger partitions use aggregations and joins
# that can spill to disk.
_WINDOWS_PER_HASH_JOIN = 2**21
# Maximum number of unigrams to broadcast.
_FREQUENT_WORDS = 2**18
# Log terms are summed as fixed-point integers in this unit, so scores do not depend on row order.
_FIXED_POINT_UNIT = 1e-9
_COUNT_TABLES = ("w2w3", "w1w2w3", "w2w3w4")
_SUM_COLUMNS = ("n_words", "unigrams", "bigrams", "trigrams", "logs")


def score_held_out(docs: DataFrame, parts: int = 4) -> DataFrame:
    """Score each document with leave-one-out counts, so its own n-grams cannot inflate its score.

    Returns one row per document: ``doc_id``, ``n_words``, ``matches`` (word counts by longest matching n-gram order,
    0 to 3), the total ``log10_score`` and the ``perplexity``. A text without words has score 0 and null perplexity.

    The texts are scanned twice, plus once for each of the ``parts``. Parts are shuffled sequentially, so increasing
    ``parts`` reduces disk usage without affecting the results.
    """
    if parts < 1:
        raise ValueError("The number of parts must be at least 1.")
    corpus = select_texts(docs).selectExpr("doc_id", TEXT_BYTES_EXPR)
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_hot_ngrams = min(MAX_FREQUENT, _HOT_SHARE * parts * shards)

    ngram_counts = stored(
        _aggregate_ngram_counts(
            corpus, partial(tally, 8 * BLOCK_BYTES, max_hot_ngrams)
        ).where("n = 0 OR count > 1"),
        "tallies",
    )
    (n_words,) = (
        ngram_counts.where("n = 0").selectExpr("coalesce(sum(count), 0)").first()
    )
    word_counts = ngram_counts.where("n = 1").selectExpr("ngram AS word", "count")
    is_frequent = F.col("count") > _rare_count_threshold(word_counts)
    # Collects fewer than ``max_hot_ngrams`` per order. Recount them, as these counts omit blocks where they were rare.
    hot_rows = (
        ngram_counts.where(f"n > 1 AND count > {n_words // max_hot_ngrams}")
        .select("ngram")
        .collect()
    )
    hot_ngrams = np.array([ngram for (ngram,) in hot_rows], np.int64).view(np.uint64)
    hot_counts = stored(
        _aggregate_ngram_counts(corpus, partial(tally_hot, BLOCK_BYTES, hot_ngrams)),
        "hot_counts",
    )

    join_hint = (
        "shuffle_hash"
        if n_words <= parts * shards * _WINDOWS_PER_HASH_JOIN
        else "merge"
    )
    sums = corpus.selectExpr(
        "doc_id", "0L AS word", "0 AS own", *(f"0L AS {name}" for name in _SUM_COLUMNS)
    )
    for part in range(parts):
        packed = map_batches(
            corpus,
            partial(packs, BLOCK_BYTES, hot_ngrams, part, parts, shards),
            WINDOW_SCHEMA,
        )
        window_counts = _with_counts(_sharded(packed, shards), hot_counts, join_hint)
        terms = _apply_word_counts(
            _compute_score_terms(window_counts),
            F.broadcast(word_counts.where(is_frequent)),
        )
        sums = sums.union(stored(_sum_terms(terms, "doc_id", "word", "own"), "terms"))
    rare_word_terms = _apply_word_counts(
        sums.where("own > 0"), word_counts.where(~is_frequent).hint("merge")
    )
    return _compute_scores(
        _sum_terms(sums.where("own = 0").union(rare_word_terms), "doc_id"), n_words
    )


def _aggregate_ngram_counts(
    corpus: DataFrame, count_fn: Callable[[Batches], Iterable[Columns]]
) -> DataFrame:
    return (
        map_batches(corpus, count_fn, NGRAM_COUNT_SCHEMA)
        .groupBy("n", "ngram")
        .agg(F.expr("sum(count) AS count"))
    )


def _rare_count_threshold(word_counts: DataFrame) -> int:
    """Return a low count threshold that at most ``_FREQUENT_WORDS`` words exceed, from a few hundred histogram bins."""
    bins = word_counts.groupBy(F.expr("floor(8 * log2(count))")).agg(
        *exprs("max(count) AS top", "count(*) AS size")
    )
    remaining_capacity = _FREQUENT_WORDS
    for max_count, bin_size in sorted(
        bins.select("top", "size").collect(), reverse=True
    ):
        remaining_capacity -= bin_size
        if remaining_capacity < 0:
            return max_count
    return 0


def _sharded(packed: DataFrame, shards: int) -> DataFrame:
    """Repartition by shard so that all downstream consumers reuse one shuffle.

    Spark only reuses an exchange when its consumers read the same rows and columns. The no-op filter references every
    column to prevent column pruning, and also blocks predicate pushdown.
    """
    return packed.repartitionById(shards, "shard").where(
        "spark_partition_id() >= 0 OR hash(*) = 0"
    )


def _unpack_windows(packed: DataFrame) -> DataFrame:
    """Explode the packed arrays into one row per window."""
    columns = (f"{name}[place] AS {name}" for name in WINDOW_COLUMNS)
    return packed.selectExpr("*", "posexplode(doc_id) AS (place, _)").selectExpr(
        "shard", *columns
    )


def _with_counts(
    sharded: DataFrame, hot_counts: DataFrame, join_hint: str
) -> DataFrame:
    """Add leave-one-out counts for each window's three n-grams (``w2w3`` etc.), null if no other document has them."""
    joined = _unpack_windows(sharded)
    build_count_table = (
        _build_count_table_in_memory
        if join_hint == "shuffle_hash"
        else _build_count_table
    )
    for name in _COUNT_TABLES:
        # A trigram can only occur in another document if its bigrams do.
        join_key = (
            "key_w2w3" if name == "w2w3" else f"if(w2w3 IS NULL, NULL, key_{name})"
        )
        joined = (
            joined.selectExpr("*", f"{join_key} AS ngram")
            .join(
                build_count_table(sharded, name).hint(join_hint),
                ["shard", "ngram"],
                "left",
            )
            .join(
                F.broadcast(hot_counts.selectExpr("ngram", f"count AS hot_{name}")),
                "ngram",
                "left",
            )
            .selectExpr(
                "*",
                f"nullif(coalesce(hot_{name}, all_{name}) - nullif(own_{name}, 0), 0) AS {name}",
            )
            .drop("ngram")
        )
    return joined.selectExpr("*", W3_EXPR)


def _build_count_table(sharded: DataFrame, name: str) -> DataFrame:
    """Build a count table with one row per ``ngram`` that occurs more than once in a shard."""
    ngrams = sharded.selectExpr("shard", f"explode(key_{name}) AS ngram")
    return (
        ngrams.groupBy("shard", "ngram")
        .agg(F.expr(f"count(*) AS all_{name}"))
        .where(f"all_{name} > 1")
    )


def _build_count_table_in_memory(sharded: DataFrame, name: str) -> DataFrame:
    """Build the same table as ``_build_count_table`` for shards whose keys fit in memory.

    Most n-grams occur once, so hash-aggregating all of them is slow. Instead, each shard's keys are sorted and only
    those equal to the previous key are aggregated. Keys are compared in slices that overlap by one element, so that no
    exploded row references a large array.
    """
    return (
        sharded.groupBy("shard")
        .agg(F.expr(f"sort_array(flatten(collect_list(key_{name}))) AS keys"))
        .selectExpr("*", f"explode(sequence(1, size(keys), {PACK_WINDOWS})) AS start")
        .selectExpr("shard", f"slice(keys, start, {PACK_WINDOWS + 1}) AS keys")
        .selectExpr("*", "posexplode_outer(keys) AS (place, ngram)")
        .where("ngram = get(keys, place - 1)")
        .groupBy("shard", "ngram")
        .agg(F.expr(f"count(*) + 1 AS all_{name}"))
    )


def _compute_score_terms(window_counts: DataFrame) -> DataFrame:
    """Compute each window's contribution to its document's score. Unless ``own`` is 0, ``word`` still needs a lookup."""
    return window_counts.selectExpr(
        "doc_id",
        "if(w2w3 IS NULL, w3, w2) AS word",
        "CASE WHEN w1w2w3 IS NOT NULL THEN 0 WHEN w2w3 IS NULL THEN own_w3 ELSE own_w2 END AS own",
        "bigint(own_w3 > 0) AS n_words",
        "0L AS unigrams",
        "bigint(own_w3 > 0 AND w1w2w3 IS NULL AND w2w3 IS NOT NULL) AS bigrams",
        "bigint(w1w2w3 IS NOT NULL) AS trigrams",
        f"if(own_w3 > 0, {_fixed_point_log10('coalesce(w1w2w3, w2w3)')}, 0) - if(w2w3w4 IS NULL, 0, {_fixed_point_log10('w2w3')}) AS logs",
    )


def _apply_word_counts(terms: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Apply word counts to matching terms, as the denominator for a bigram match and as the numerator otherwise."""
    held_out_count = "if(own > 0, count - own, NULL)"
    return terms.join(word_counts, "word", "left").selectExpr(
        "doc_id",
        "if(own > 0 AND count IS NULL, word, 0) AS word",
        "if(count IS NULL, own, 0) AS own",
        "n_words",
        f"if({held_out_count} > 0, n_words - bigrams, unigrams) AS unigrams",
        "bigrams",
        "trigrams",
        f"logs + (n_words - 2 * bigrams) * {_fixed_point_log10(held_out_count)} AS logs",
    )


def _fixed_point_log10(count_expr: str) -> str:
    return f"if({count_expr} > 1, bigint(rint(log10({count_expr}) / {_FIXED_POINT_UNIT}D)), 0)"


def _sum_terms(terms: DataFrame, *group_cols: str) -> DataFrame:
    return terms.groupBy(*group_cols).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in _SUM_COLUMNS))
    )


def _compute_scores(sums: DataFrame, n_words: int) -> DataFrame:
    n_unknown = "(n_words - unigrams - bigrams - trigrams)"
    n_other_words = f"({n_words}L - n_words)"
    max_order_sum = "n_words + greatest(n_words - 1, 0) + greatest(n_words - 2, 0)"
    n_backoffs = f"{max_order_sum} - unigrams - 2 * bigrams - 3 * trigrams"
    unigram_normalizer = f"unigrams * log10(greatest({n_other_words}, 1)) + {n_unknown} * log10({n_other_words} + 1)"
    return sums.selectExpr(
        "doc_id",
        "n_words",
        f"array({n_unknown}, unigrams, bigrams, trigrams) AS matches",
        f"logs * {_FIXED_POINT_UNIT}D + ({n_backoffs}) * log10({BACKOFF}D) - ({unigram_normalizer}) AS log10_score",
    ).selectExpr("*", "pow(10, -try_divide(log10_score, n_words)) AS perplexity")
