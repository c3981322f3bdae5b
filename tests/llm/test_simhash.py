import random
import re
from itertools import combinations

import pytest
import xxhash

from postsieve.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    build_corpus,
    create_documents_df,
    generate_prose,
)

BASE_TEXT = generate_prose(1, 900)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"{BASE_TEXT} {generate_prose(2, 3 * n)}") for n in range(30)),
    *((100 + n, generate_prose(100 + n, 50)) for n in range(20)),
    (200, BASE_TEXT.upper()),
    (201, "Two Words"),
    (202, "two\nwords"),
    (203, "É"),
    (204, "é"),
    (205, "four words that tie"),
    (206, generate_prose(3, 40_000)),
]


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(corpus: dict[int, str]) -> dict[int, tuple[int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in corpus.items()
    }
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return {
        doc_id: (fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    }


def test_fingerprints_and_groups_match_reference(spark):
    expected = reference_groups(build_corpus(ROWS))
    actual = collect_by_id(find_near_duplicate_groups(create_documents_df(spark, ROWS)))
    assert {
        doc_id: (row.fingerprint % 2**64, row.component_id)
        for doc_id, row in actual.items()
    } == expected
    is_transitive_match = [
        (fingerprint ^ expected[component_id][0]).bit_count() > 2
        for fingerprint, component_id in expected.values()
    ]
    assert any(is_transitive_match)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(collect_by_id(deduplicated_df)) == {
        component_id
        for _, component_id in reference_groups(build_corpus(ROWS)).values()
    }


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 256), (2, 256), (2, 3), (3, 40)]
)
def test_finds_all_similar_pairs_when_oversized_buckets_are_split(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randrange(4)) for _ in range(400))
    fingerprints = sorted(
        {
            (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63
            for bits in bit_flips
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(
            map(
                tuple,
                find_similar_pairs(fingerprints_df, distance, bucket_size).collect(),
            )
        )
        == expected
    )
