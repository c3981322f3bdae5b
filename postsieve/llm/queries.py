"""Audit reports that run each corpus operator on a data directory with its production settings.

Texts and token ids are reported as digests, so two runs can be compared without storing their full output.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from postsieve.functions.sql import string_array
from postsieve.llm import (
    exact_dedup,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    trigram_scores,
)
from postsieve.llm.corpus import select_texts
from postsieve.llm.line_dedup import remove_common_lines
from postsieve.llm.merkle import build_manifest
from postsieve.llm.substring_dedup import remove_repeated_passages
from postsieve.llm.suffix_dedup import remove_repeated_bytes
from postsieve.llm.warc_reader import read_archives
from postsieve.llm.warc_writer import write_archives
from postsieve.storage.folders import Folder

JUNK = "junk"
# Target token share per domain: high-quality text is weighted by language, and junk is excluded.
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.17, "fr": 0.17, "es": 0.14, JUNK: 0.0}
_N_REMOVED_EXPR = (
    "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed"
)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def domain_labels(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the domain of each document in ``labels``: junk if its quality is 0, or its language if it is 1."""
    labels = docs.sparkSession.read.parquet(f"{sf_dir}/labels.parquet").select(
        "doc_id", "quality"
    )
    domain_expr = f"CASE quality WHEN 0 THEN '{JUNK}' WHEN 1 THEN lang END AS domain"
    return labels.join(docs.select("doc_id", "lang"), "doc_id").selectExpr(
        "doc_id", domain_expr
    )


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Report each document chunk's position in the packed 2,048-token sequences and the CRC-32 of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    chunks = packing.tokenize_and_chunk(docs, tokenizer_path)
    return packing.pack_chunks(
        chunks.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def manifest_report(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Report each row's Merkle manifest entry and whether the matching row in ``replica`` verifies against the root."""
    siblings_expr = "array_join(transform(proof, step -> step.left || step.right), '')"
    audited = build_manifest(docs).audit(replica)
    return audited.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def domain_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's domain posteriors, and the sampling rate and copy count to match ``DOMAIN_WEIGHTS``."""
    docs = documents(spark, sf_dir)
    rates = mixing.fit_mixture(docs, domain_labels(docs, sf_dir), DOMAIN_WEIGHTS).rates
    posterior_exprs = (
        f"coalesce(posteriors['{domain}'], 0D) AS p_{domain}"
        for domain in DOMAIN_WEIGHTS
    )
    return rates.selectExpr("doc_id", "n_tokens", *posterior_exprs, "rate", "copies")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and the SHA-256 of its text with whitespace removed."""
    docs = documents(spark, sf_dir)
    digests = select_texts(docs).selectExpr(
        "doc_id", f"{exact_dedup.DIGEST_EXPR} AS text_sha256"
    )
    return exact_dedup.find_duplicate_groups(docs).join(digests, "doc_id")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the format matches, plus a list of all spans."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans = pii.find_personal_data(documents(spark, sf_dir)).spans
    return spans.selectExpr(
        "*", "filter(spans, span -> NOT span.learned) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in pii.KINDS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_learned",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after deduplicating 20-word passages, keeping the first occurrence."""
    deduplicated = remove_repeated_passages(documents(spark, sf_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", _N_REMOVED_EXPR, "sha2(kept, 256) AS kept_sha256"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(documents(spark, sf_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents (leave-one-out)."""
    scores = trigram_scores.score_held_out(documents(spark, sf_dir))
    match_exprs = (
        f"matches[{n}] AS n_{name}"
        for n, name in enumerate(("unknown", "unigrams", "bigrams", "trigrams"))
    )
    return scores.selectExpr(
        "doc_id", "n_words", *match_exprs, "log10_score", "perplexity"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the packing report."""
    return packing_report(documents(spark, sf_dir))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after deduplicating 100-byte substrings, keeping the first occurrence."""
    return remove_repeated_bytes(documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED_EXPR,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's main counts, whether it passed the quality rules, and which signals failed."""
    base_signals = string_array(rule.signal for rule in quality.BASE_RULES)
    return quality.judge(documents(spark, sf_dir)).selectExpr(
        "doc_id",
        *quality.COUNTS,
        f"arrays_overlap(failed, {base_signals}) AS base_failed",
        "kept",
        "array_join(failed, ',') AS failed",
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC archives, then read them back and report each page's record."""
    archive_dir = Folder.for_job(spark, "archives", out_dir).path
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), archive_dir)
    return read_archives(spark, archive_dir).selectExpr(
        "bigint(substring_index(record_id, ':', -1)) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(substring_index(refers_to, ':', -1)) AS refers_to",
    )


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after deduplicating long lines that appear in five or more documents."""
    return remove_common_lines(documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(kept, 256) AS kept_sha256",
    )
