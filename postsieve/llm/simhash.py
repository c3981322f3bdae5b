"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku, Jain and Das Sarma, WWW 2007).

Texts with no words have a zero fingerprint and are matched like any other. A text shorter than a shingle is treated as
a single shingle. A bit with tied shingle votes is set to 0. See ``corpus`` for other input edge cases.
"""

from functools import partial
from itertools import combinations, islice, repeat
from math import ceil, log

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.batches import Batches, split_batches, map_batches
from postsieve.llm.corpus import stored, select_texts, without
from postsieve.scale.components import label_components
from postsieve.scale.joins import JoinSide, lookup, union_all

BITS = 64
SEED = 42
# Number of blocks per join key: about 43 bits at distance 2, which keeps random collisions rare among
# a trillion fingerprints.
KEY_BLOCKS = 4
_SHINGLE_BATCH_SIZE = 2**15
_BLOCK_BYTES = 2**22


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of ``text`` as a signed integer, ignoring ASCII case.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each ``doc_id``, its ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    Fingerprints are deduplicated first, so exact duplicates add no cost to the pair search.
    """
    binary_docs = select_texts(docs).selectExpr("doc_id", "binary(text) AS text")
    doc_fingerprints = map_batches(
        binary_docs,
        partial(_fingerprint_batches, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )
    doc_fingerprints = stored(doc_fingerprints, "fingerprints")
    unique_fingerprints = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprint_classes",
    )
    edges = find_similar_pairs(unique_fingerprints.select("fingerprint"), max_distance)
    labelled = stored(
        label_components(
            unique_fingerprints.selectExpr("*", "fingerprint AS label"), "label", edges
        ),
        "labels",
    )
    components = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component_ids = lookup(labelled, components, "label", "inner").select(
        "fingerprint", "component_id"
    )
    return lookup(doc_fingerprints, component_ids, "fingerprint", "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    return without(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).where(
            "doc_id != component_id"
        ),
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Return all fingerprint pairs ``a`` < ``b`` within Hamming distance ``max_distance``. Pairs may be repeated.

    When split into ``max_distance + KEY_BLOCKS`` blocks, two such fingerprints match on at least ``KEY_BLOCKS``. Each
    combination of blocks defines a mask, and a bucket holds the fingerprints that match under one mask. Buckets larger
    than ``bucket_size`` are split on more bits in the same way, which bounds the comparisons without missing any pair.
    """
    n_blocks = max_distance + KEY_BLOCKS
    block_masks = _build_masks(
        [bit * n_blocks // BITS for bit in range(BITS)], n_blocks
    )
    masks_expr = _mask_array_literal(
        [sum(key_masks) for key_masks in combinations(block_masks, KEY_BLOCKS)]
    )
    bucket_cols = ["bits", "mask"]
    entries = _with_bucket_key(
        fingerprints.selectExpr("fingerprint", f"explode({masks_expr}) AS mask")
    )
    small_bucket_entries = []
    for partition_masks in _bit_partitionings(max_distance + 1):
        oversized_buckets = JoinSide.of(
            entries.groupBy(*bucket_cols)
            .count()
            .where(f"count > {bucket_size}")
            .select(*bucket_cols)
        )
        if not oversized_buckets.table.count():
            break
        small_bucket_entries.append(
            lookup(entries, oversized_buckets, bucket_cols, "left_anti")
        )
        refined_mask_expr = f"explode(transform({_mask_array_literal(partition_masks)}, stripe -> mask | stripe)) AS mask"
        entries = lookup(
            entries, oversized_buckets, bucket_cols, "left_semi"
        ).selectExpr("fingerprint", refined_mask_expr)
        entries = _with_bucket_key(stored(entries.distinct(), "finer_buckets"))
    entries = union_all(*small_bucket_entries, entries)
    left, right = (entries.withColumnRenamed("fingerprint", name) for name in "ab")
    return (
        left.join(right, bucket_cols)
        .where(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def _fingerprint_batches(shingle_words: int, batches: Batches):
    for batch in split_batches(batches, _BLOCK_BYTES):
        yield batch["doc_id"], [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]


def _with_bucket_key(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("fingerprint", "mask", "fingerprint & mask AS bits")


def _bit_partitionings(n_parts: int) -> list[list[int]]:
    """Return independent partitionings of the bits into ``n_parts`` masks, one per base-``n_parts`` bit index digit."""
    n_digits = ceil(log(BITS, n_parts)) if n_parts > 1 else 0
    return [
        _build_masks([bit // n_parts**digit % n_parts for bit in range(BITS)], n_parts)
        for digit in range(n_digits)
    ]


def _build_masks(bit_to_part: list[int], n_parts: int) -> list[int]:
    return [
        sum(1 << bit for bit in range(BITS) if bit_to_part[bit] == part)
        for part in range(n_parts)
    ]


def _mask_array_literal(masks: list[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"
