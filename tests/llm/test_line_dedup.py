import random
from collections import defaultdict

import numpy as np
import pytest

from postsieve.llm import line_dedup
from postsieve.llm.line_dedup import (
    LineIndex,
    index_lines,
    remove_common_lines,
    remove_indexed_lines,
)
from postsieve.llm.perfect_hash import PerfectHash
from postsieve.storage.folders import releasing_steps
from tests.llm.support import (
    EDGE_CASE_ROWS,
    build_corpus,
    create_documents_df,
    generate_prose,
)
from tests.support.rows import assert_same_rows

FOOTER = "All rights reserved by the made-up publisher of this page."


def reference_line_dedup(
    rows: list[tuple],
    indexed_rows: list[tuple],
    min_documents: int = 5,
    min_chars: int = 40,
) -> list[tuple]:
    def normalise(line: str) -> str:
        return "".join(
            c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in build_corpus(indexed_rows).items():
        for line in text.split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_documents
    }
    for doc_id, text in build_corpus(rows).items():
        lines = text.split("\n")
        keep_mask = [
            canonical_ids.get(normalise(line), doc_id) == doc_id for line in lines
        ]
        dropped_indices = [i for i, keep in enumerate(keep_mask) if not keep]
        result.append(
            (
                doc_id,
                len(lines),
                dropped_indices,
                "\n".join(line for line, keep in zip(lines, keep_mask) if keep),
            )
        )
    return result


def make_rows_with_common_lines() -> list[tuple]:
    """Build rows with variants of a frequent line, lines near both thresholds, and a document with many lines."""
    rng = random.Random(0)
    footer_variants = [
        FOOTER,
        FOOTER.upper(),
        f" \t{FOOTER}\r",
        f"\x0b{FOOTER}\x0c",
        f"\xa0{FOOTER}",
        f"{FOOTER}\x1c",
    ]
    shared_lines = [generate_prose(n, 12) for n in range(120)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        "x" * 39 + " ",
        "",
    ]
    rows = [
        (
            n,
            "\n".join(
                [
                    *rng.sample(shared_lines, 2),
                    generate_prose(1000 + n, 12),
                    rng.choice(footer_variants),
                ]
            ),
        )
        for n in range(400)
    ]
    rows += [(500 + n, "\n".join(shared_lines[-6:])) for n in range(5)]
    rows += [
        (600, FOOTER),
        (601, f"{FOOTER}\n{generate_prose(7, 9)}\n" * 30_000),
        (602, f"{FOOTER}\n\n{FOOTER}\n"),
    ]
    return [*rows, *[(700, generate_prose(700, 20))] * 5, *EDGE_CASE_ROWS]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_is_collision_free_and_compact(n_keys):
    high, low = np.random.default_rng(n_keys).integers(
        2**64, size=(2, n_keys), dtype=np.uint64
    )
    high[: n_keys // 3], low[n_keys - n_keys // 3 :] = 7, 7
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 4 * n_keys + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones(2, np.uint64), np.ones(2, np.uint64))


@pytest.mark.parametrize("shard_keys", [60, line_dedup.SHARD_KEYS])
def test_line_removal_matches_reference_regardless_of_shard_count(
    spark, monkeypatch, settings, shard_keys
):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard_keys)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 23})
    rows = make_rows_with_common_lines()
    assert_same_rows(
        remove_common_lines(create_documents_df(spark, rows)),
        reference_line_dedup(rows, rows),
    )


def test_index_is_compact_and_applies_to_new_documents_at_any_threshold(spark):
    indexed_rows = make_rows_with_common_lines()
    index = index_lines(create_documents_df(spark, indexed_rows), min_chars=10)
    (shard,) = index.shards.collect()
    assert (
        sum(map(len, (shard.bits, shard.fingerprints, shard.counts, shard.last_ids)))
        < 15 * len(shard.last_ids) / 8
    )
    new_rows = [
        (2000 + n, f"{generate_prose(n, 12)}\n{generate_prose(5000 + n, 12)}\n{FOOTER}")
        for n in range(300)
    ]
    for threshold in (1, 8, 10**6):
        expected = reference_line_dedup(new_rows, indexed_rows, threshold, min_chars=10)
        assert_same_rows(
            remove_indexed_lines(
                create_documents_df(spark, new_rows), index, threshold
            ),
            expected,
        )


def test_empty_index_removes_no_lines(spark):
    result_df = remove_indexed_lines(
        create_documents_df(spark, [(1, FOOTER)]),
        index_lines(create_documents_df(spark, [])),
        min_documents=1,
    )
    assert_same_rows(result_df, [(1, 1, [], FOOTER)])


def test_saved_index_applies_to_new_documents_after_job_cleanup(spark, tmp_path):
    footer = "A footer of under forty letters"
    with releasing_steps(spark):
        corpus_df = create_documents_df(
            spark, [(n, f"page {n}\n{footer}") for n in range(5)]
        )
        index_lines(corpus_df, min_chars=20).save(str(tmp_path))
    new_docs_df = create_documents_df(
        spark, [(9, f"{footer.upper()}\nA line that the index has never seen")]
    )
    (row,) = remove_indexed_lines(
        new_docs_df, LineIndex.load(spark, str(tmp_path))
    ).collect()
    assert row == (9, 2, [0], "A line that the index has never seen")
