"""Stupid Backoff scoring (Brants et al., EMNLP 2007) using joins against hash-partitioned n-gram count tables.

For each order, the corpus is exploded into one row per n-gram and aggregated into a count table. Every word starts
with the out-of-vocabulary (OOV) score, and each known n-gram ending at that word adds its *gain*: its log ratio minus
that of the lower-order n-gram it would back off to. The gains telescope to the ratio of the longest known n-gram, so
a score is a plain sum over the join of a document's n-grams with the tables, with no regrouping by word position.

A table's hash partitions are counted and joined sequentially to bound shuffle disk usage. The few most frequent
n-grams use a broadcast join, which keeps hot keys out of the shuffle joins.

Words are split on ASCII whitespace with A-Z lowercased, and n-grams never cross document boundaries. Words and n-grams
are identified by 64-bit hashes. A text without words has a score of 0 and null perplexity. See ``corpus`` for how
other edge cases are handled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs
from postsieve.llm.batches import (
    Batches,
    split_batches,
    lengths_to_offsets,
    byte_lengths,
    map_batches,
)
from postsieve.llm.corpus import stored, materialise_to, select_texts
from postsieve.llm.hashing import hash_pairs
from postsieve.scale.joins import union_all
from postsieve.storage.folders import Folder, releasing_steps

BACKOFF = 0.4
# An n-gram is frequent if its count exceeds n_words / MAX_FREQUENT, so every broadcast has fewer rows than this.
MAX_FREQUENT = 2**20
BLOCK_BYTES = 2**20
_ROWS_PER_HASH_TABLE = 2**20
_SPARK_HASH_SEED = 42
# Gains are summed as integer multiples of this unit so that scores do not depend on row order.
_FIXED_POINT_UNIT = 1e-9
_COUNT_COLUMNS = ("count", "context", "shorter", "shorter_context")


@dataclass(frozen=True)
class CountTable:
    """N-gram counts of a single order for a corpus of ``n_words`` words, in ``parts`` hash partitions."""

    rows: DataFrame
    """One row per n-gram: its words' ``xxhash64`` as ``w1`` to ``wN``, and its ``count``. ``context`` is the count of
    its (n-1)-word prefix. ``shorter`` and ``shorter_context`` are the same two counts with the first word removed."""
    n: int
    n_words: int
    parts: int

    def joined(self, rows: DataFrame, *value_exprs: str) -> Iterator[DataFrame]:
        """Inner join ``rows`` on ``ngram``, adding ``value_exprs``. Yield frequent matches, then the rest by partition."""
        is_frequent = F.col("count") > self.n_words // MAX_FREQUENT
        columns = _ngram_hash(_words(self.n)), *value_exprs
        frequent, rare = (
            self.rows.where(condition).selectExpr(*columns)
            for condition in (is_frequent, ~is_frequent)
        )
        yield rows.join(F.broadcast(frequent), "ngram").drop("ngram")

        n_rare = rare.count()
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_hint = (
            "shuffle_hash"
            if n_rare <= self.parts * shuffle_partitions * _ROWS_PER_HASH_TABLE
            else "merge"
        )
        for partition in range(self.parts if n_rare else 0):
            partition_filter = f"pmod(ngram, {self.parts}) = {partition}"
            unmatched = rows.where(partition_filter).join(
                F.broadcast(frequent), "ngram", "left_anti"
            )
            yield unmatched.join(
                rare.where(partition_filter).hint(join_hint), "ngram"
            ).drop("ngram")


def count_ngrams(
    docs: DataFrame, order: int = 3, min_count: int = 1, parts: int = 4
) -> list[CountTable]:
    """Build a model with one count table per order from 1 to ``order``, keeping n-grams seen at least ``min_count`` times.

    Increasing ``parts`` reduces shuffle disk usage at the cost of more passes over the words. Results are unaffected.
    """
    return _build_count_tables(
        _encode_documents(docs, own_orders=0), order, min_count, parts
    )


def score(docs: DataFrame, model: Sequence[CountTable]) -> DataFrame:
    """Score documents using n-gram counts from another corpus.

    Returns one row per document: ``doc_id``, ``n_words``, ``matches`` (word counts by longest matched order: 0, 1, ...),
    the summed ``log10_score`` and the ``perplexity``. An OOV word backs off once more, to 1 / (corpus word count + 1).
    """
    return _score_encoded(_encode_documents(docs, own_orders=0), model, held_out=False)


def score_held_out(docs: DataFrame, order: int = 3, parts: int = 4) -> DataFrame:
    """Like ``score``, but with leave-one-out counts from ``docs``, so that no document inflates its own score."""
    encoded = _encode_documents(docs, own_orders=order)
    # Singleton n-grams appear in no other document, so pruning them does not affect the scores.
    return _score_encoded(
        encoded, _build_count_tables(encoded, order, 2, parts), held_out=True
    )


def _words(n: int) -> list[str]:
    return [f"w{position}" for position in range(1, n + 1)]


def _ngram_hash(word_columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(word_columns)}) AS ngram"


def _explode_ngrams(encoded: DataFrame, n: int, *columns: str) -> DataFrame:
    """Return one row per ``ngram`` occurrence, with its words. ``columns`` may use ``place``, the last word's index."""
    positions = encoded.where(f"n_words >= {n}").selectExpr(
        "*", f"explode(sequence({n - 1}, n_words - 1)) AS place"
    )
    word_exprs = (
        f"words[place - {n - position}] AS {name}"
        for position, name in enumerate(_words(n), 1)
    )
    return positions.selectExpr(*word_exprs, *columns).selectExpr(
        "*", _ngram_hash(_words(n))
    )


def _build_count_tables(
    encoded: DataFrame, order: int, min_count: int, parts: int
) -> list[CountTable]:
    if order < 1 or parts < 1:
        raise ValueError("The order and the number of parts must be at least 1.")

    def count_partition(n: int, condition: str) -> DataFrame:
        counts = _explode_ngrams(encoded, n).where(condition).groupBy(_words(n)).count()
        return stored(counts.where(f"count >= {min_count}"), "ngram_counts")

    (n_words,) = encoded.selectExpr("coalesce(sum(n_words), 0)").first()
    oov_backoff_exprs = (
        f"{n_words}L AS context",
        "1L AS shorter",
        f"{n_words + 1}L AS shorter_context",
    )
    # Unigrams are mostly aggregated and joined map-side, so one partition is enough.
    model = [
        CountTable(
            count_partition(1, "true").selectExpr("*", *oov_backoff_exprs),
            1,
            n_words,
            parts=1,
        )
    ]
    for n in range(2, order + 1):
        folder = Folder.for_job(encoded.sparkSession, "ngram_table")
        with releasing_steps(encoded.sparkSession):
            counts = union_all(
                *(
                    count_partition(n, f"pmod(ngram, {parts}) = {partition}")
                    for partition in range(parts)
                )
            )
            model.append(
                CountTable(
                    materialise_to(_with_lower_order_counts(counts, model[-1]), folder),
                    n,
                    n_words,
                    parts,
                )
            )
    return model


def _with_lower_order_counts(counts: DataFrame, lower_table: CountTable) -> DataFrame:
    """Add context and backoff counts. The tables are far smaller than the exploded corpus, so one partition is enough."""
    word_columns = _words(lower_table.n + 1)
    unpartitioned = replace(lower_table, parts=1)
    prefixes = counts.selectExpr("*", _ngram_hash(word_columns[:-1]))
    with_context = stored(
        union_all(*unpartitioned.joined(prefixes, "count AS context")), "ngram_contexts"
    )
    suffixes = with_context.selectExpr("*", _ngram_hash(word_columns[1:]))
    return union_all(
        *unpartitioned.joined(
            suffixes, "count AS shorter", "context AS shorter_context"
        )
    )


def _score_encoded(
    encoded: DataFrame, model: Sequence[CountTable], held_out: bool
) -> DataFrame:
    orders = range(1, len(model) + 1)
    gains = (
        partition_gains
        for table in model
        for partition_gains in _compute_gains(encoded, table, held_out)
    )
    match_counts = ", ".join(f"sum(if(n = {n}, known, 0))" for n in orders)
    aggs = exprs(
        "sum(n_words) AS n_words",
        "coalesce(sum(gain), 0) AS gain",
        f"array(sum(n_words), {match_counts}) AS known",
    )
    backoffs = " + ".join(f"greatest(n_words - {n - 1}, 0)" for n in orders)
    corpus_size = f"{model[0].n_words}L - {'n_words' if held_out else 0}"
    return (
        union_all(encoded.select("doc_id", "n_words"), *gains)
        .groupBy("doc_id")
        .agg(*aggs)
        .selectExpr(
            "doc_id",
            "n_words",
            "transform(known, (words, n) -> words - coalesce(get(known, n + 1), 0)) AS matches",
            f"gain * {_FIXED_POINT_UNIT}D + ({backoffs}) * log10({BACKOFF}D) - n_words * log10({corpus_size} + 1) AS log10_score",
        )
        .selectExpr("*", "pow(10, -try_divide(log10_score, n_words)) AS perplexity")
    )


def _compute_gains(
    encoded: DataFrame, table: CountTable, held_out: bool
) -> Iterator[DataFrame]:
    """For each table partition, yield every document's matched n-gram count (``known``) and total ``gain``."""
    doc_counts = (
        dict(zip(_COUNT_COLUMNS, _in_document_counts(table.n))) if held_out else {}
    )
    ngrams = _explode_ngrams(
        encoded,
        table.n,
        "doc_id",
        *(f"{count} AS own_{name}" for name, count in doc_counts.items()),
    )
    count, context, shorter, shorter_context = (
        f"double({name} - {f'own_{name}' if doc_counts else 0})"
        for name in _COUNT_COLUMNS
    )
    gain = f"log10({count} * {shorter_context} / ({BACKOFF}D * {context} * {shorter}))"
    aggs = exprs(
        "count(*) AS known", f"sum(bigint(rint({gain} / {_FIXED_POINT_UNIT}D))) AS gain"
    )
    for matched in table.joined(ngrams, *_COUNT_COLUMNS):
        doc_gains = matched.where(f"{count} > 0").groupBy("doc_id").agg(*aggs)
        yield stored(doc_gains, "gains").selectExpr("*", f"{table.n} AS n")


def _in_document_counts(n: int) -> tuple[str, str, str, str]:
    """Return SQL expressions for a document's contribution to the four counts of the n-gram ending at ``place``."""
    if n == 1:
        return "own_1[place]", "n_words", "0", "n_words"
    shorter_context = "n_words" if n == 2 else f"own_{n - 2}[place - 1]"
    return (
        f"own_{n}[place]",
        f"own_{n - 1}[place - 1]",
        f"own_{n - 1}[place]",
        shorter_context,
    )


def _encode_documents(docs: DataFrame, own_orders: int) -> DataFrame:
    """Encode documents as hashed ``words``. ``own_N`` holds the in-document count of the n-gram ending at each word."""
    corpus = select_texts(docs).selectExpr("doc_id", "binary(text) AS text")
    count_fields = (f"own_{n} array<int>" for n in range(1, own_orders + 1))
    schema = ", ".join(
        ("doc_id bigint, n_words int, words array<bigint>", *count_fields)
    )
    return stored(
        map_batches(corpus, partial(_hash_words, BLOCK_BYTES, own_orders), schema),
        "words",
    )


def _hash_words(size: int, own_orders: int, batches: Batches):
    for block in split_batches(batches, size):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(block["text"].cast(pa.binary()).view(pa.string()))
        )
        # Leading or trailing whitespace produces an empty token.
        is_word = byte_lengths(tokens.values) > 0
        dict_encoded = tokens.values.view(pa.binary()).dictionary_encode()
        hashes = map(
            partial(xxhash.xxh64_intdigest, seed=_SPARK_HASH_SEED),
            dict_encoded.dictionary.to_numpy(False),
        )
        words = np.fromiter(hashes, np.uint64)[dict_encoded.indices.to_numpy()[is_word]]
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].astype(
            np.int32
        )
        word_arrays = words.view(np.int64), *_repeats_within_documents(
            words, offsets, own_orders
        )
        yield block["doc_id"], np.diff(offsets), *(
            pa.ListArray.from_arrays(offsets, values) for values in word_arrays
        )


def _repeats_within_documents(
    words: np.ndarray, offsets: np.ndarray, max_order: int
) -> Iterator[np.ndarray]:
    """Yield in-document n-gram counts for each order.

    Word hashes are salted per document, so an n-gram that crosses a document boundary never matches a valid one.
    """
    salted_words = ngrams = hash_pairs(
        words, np.repeat(offsets[:-1].astype(np.uint64), np.diff(offsets))
    )
    for _ in range(max_order):
        codes = pa.array(ngrams).dictionary_encode().indices.to_numpy()
        yield np.bincount(codes).astype(np.int32)[codes]
        ngrams = hash_pairs(np.insert(ngrams, 0, 0)[:-1], salted_words)
