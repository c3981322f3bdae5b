"""Exact deduplication that narrows candidates by length, then prefix hash, then SHA-256.

Texts are compared with whitespace removed, so null, empty and blank texts are duplicates of each other. Each group
keeps the document with the longest original text, breaking ties by smallest ID. See ``corpus`` for other edge
cases. Text is never shuffled, and groups are only counted, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.corpus import WHITE_SPACE, stored, select_texts, without
from postsieve.llm.id_filter import with_bloom_membership
from postsieve.scale.joins import lookup

NORMALISED_TEXT_EXPR = f"regexp_replace(text, r'{WHITE_SPACE}', '')"
DIGEST_EXPR = f"sha2({NORMALISED_TEXT_EXPR}, 256)"


def find_duplicate_groups(docs: DataFrame, prefix_chars: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the group's retained document), ``group_size`` and ``kept`` for each document."""
    corpus = select_texts(docs)
    fingerprints = stored(
        corpus.selectExpr(
            "doc_id", "length(text) AS n_chars", f"{NORMALISED_TEXT_EXPR} AS normal"
        ).selectExpr(
            "doc_id",
            "n_chars",
            "octet_length(normal) AS length",
            f"xxhash64(left(normal, {prefix_chars})) AS opening",
        ),
        "outlines",
    )
    same_length = stored(_filter_duplicate_keys(fingerprints, "length"), "same_length")
    same_prefix = stored(
        _filter_duplicate_keys(same_length, "length", "opening").select(
            "doc_id", "n_chars"
        ),
        "same_opening",
    )
    digests = (
        with_bloom_membership(corpus, same_prefix)
        .where("among")
        .selectExpr("doc_id", f"unhex({DIGEST_EXPR}) AS digest")
    )
    hashed = stored(digests.join(same_prefix, "doc_id"), "digests")
    canonical_ids = hashed.groupBy("digest").agg(
        F.expr("min_by(doc_id, struct(-n_chars, doc_id)) AS keep_id"),
        F.expr("count(*) AS group_size"),
    )
    grouped = lookup(hashed, canonical_ids, "digest", "inner").select(
        "doc_id", "keep_id", "group_size"
    )
    return fingerprints.join(grouped, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per duplicate group, preserving all columns."""
    return without(docs, find_duplicate_groups(docs).where("NOT kept"))


def _filter_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    return lookup(
        df,
        df.groupBy(*key_cols).count().where("count > 1").select(*key_cols),
        key_cols,
        "left_semi",
    )
