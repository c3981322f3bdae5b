import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from postsieve.llm import merkle
from postsieve.llm.merkle import Manifest, build_manifest
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_prose,
    uses_python_udf,
)
from tests.support.rows import assert_same_rows, create_df

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# Source names that sort differently in UTF-8 and UTF-16, with group sizes near powers of three.
GROUP_SIZES = {None: 4, "": 1, "B": 2, "a": 3, "hot": 28, "～": 9, "😀": 10}
ROWS = [
    (
        7 * n + source_index,
        source,
        "en" if n % 5 else None,
        n or None,
        f"line {n}\nof {source}",
    )
    for source_index, (source, size) in enumerate(GROUP_SIZES.items())
    for n in range(size)
]
EDGE_CASE_DOCUMENTS = [
    (doc_id, "odd", "-", 1, text)
    for doc_id, text in [*EDGE_CASE_ROWS, (9007, generate_prose(1, 300_000))]
]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_index][:position]),
                    "".join(groups[group_index][position + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256(*siblings) for siblings in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return each row with its expected leaf hash, subroot, root and inclusion proof."""
    rows = sorted(
        rows,
        key=lambda row: (
            row[1] is not None,
            row[1],
            row[0] is not None,
            row[0],
            leaf_of(row),
        ),
    )
    source_groups = [
        list(source_rows) for _, source_rows in groupby(rows, lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_of, source_rows)), arity)
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def reference_root_from_proof(leaf: str, proof: list[tuple]) -> str:
    for left, right in proof:
        leaf = sha256(left, leaf, right)
    return leaf


def documents(rows: list[tuple]):
    clashing_columns = (
        *CLASHING_COLUMNS,
        "leaf",
        "tree",
        "position",
        "proof",
        "root",
        "key",
    )
    return create_df(SCHEMA, rows).withColumns(
        {name: F.lit(name) for name in clashing_columns}
    )


def assert_proofs(proofs_df, expected: list[tuple]) -> None:
    rows = proofs_df.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    assert_same_rows(rows, [(row[0], *rest) for row, *rest in expected])


@pytest.fixture(scope="module")
def manifest():
    return build_manifest(documents(ROWS + EDGE_CASE_DOCUMENTS))


@pytest.mark.parametrize("bucket_leaves", [2, merkle.BUCKET_LEAVES])
def test_proofs_match_reference_regardless_of_bucket_size(
    manifest, monkeypatch, bucket_leaves
):
    monkeypatch.setattr(merkle, "BUCKET_LEAVES", bucket_leaves)
    proofs_df = manifest.proofs()
    assert_proofs(proofs_df, reference_manifest(ROWS + EDGE_CASE_DOCUMENTS))
    assert not uses_python_udf(proofs_df)


def test_binary_tree_matches_reference_across_partitions_without_auto_broadcast(
    settings,
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert_proofs(
        build_manifest(documents(ROWS[:16]), arity=2).proofs(),
        reference_manifest(ROWS[:16], arity=2),
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table():
    leaf = leaf_of(ROWS[0])
    assert_proofs(
        build_manifest(documents(ROWS[:1])).proofs(), [(ROWS[0], leaf, leaf, leaf, [])]
    )
    empty_manifest = build_manifest(documents([]))
    assert (
        empty_manifest.root is None
        and empty_manifest.audit(documents(ROWS)).collect() == []
    )


def test_audit_detects_modified_missing_and_added_rows(manifest):
    modified = {
        row: (*row[:4], "" if row[4] is None else "other")
        for row in (
            ROWS[3],
            EDGE_CASE_DOCUMENTS[1],
            EDGE_CASE_DOCUMENTS[7],
            EDGE_CASE_DOCUMENTS[9],
        )
    }
    missing = ROWS[20]
    added = (5000, "new", "en", 1, "x")
    tampered_df = documents(
        [modified.get(row, row) for row in ROWS + EDGE_CASE_DOCUMENTS if row != missing]
        + [added]
    )
    expected = [(leaf_of(missing), None, False)] + [
        (
            leaf,
            reference_root_from_proof(leaf_of(modified.get(row, row)), proof),
            row not in modified,
        )
        for row, leaf, _, _, proof in reference_manifest(ROWS + EDGE_CASE_DOCUMENTS)
        if row != missing
    ]
    assert_same_rows(
        manifest.audit(tampered_df).select("leaf", "folded_root", "verified"), expected
    )
    assert_same_rows(
        manifest.unlisted(tampered_df),
        [(*row[:2], leaf_of(row)) for row in (added, *modified.values())],
    )


def test_saved_manifest_generates_proofs_for_selected_rows(spark, manifest, tmp_path):
    manifest.save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    assert (loaded.root, loaded.fields) == (manifest.root, merkle.FIELDS)
    expected = [
        entry
        for entry in reference_manifest(ROWS + EDGE_CASE_DOCUMENTS)
        if entry[0][0] in (11, 9005)
    ]
    assert_proofs(
        loaded.proofs(loaded.sources.leaves.where("doc_id IN (11, 9005)")), expected
    )
