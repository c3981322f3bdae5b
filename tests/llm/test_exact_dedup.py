import re
from collections import defaultdict

import pytest

from postsieve.llm import exact_dedup, id_filter
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    build_corpus,
    create_documents_df,
    generate_prose,
)

LONG_TEXT = generate_prose(1, 100_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "a b c") for n in range(100, 400)),
    (1, "abc"),
    (2, "abd"),
    (3, "a bc"),
    (4, "é é"),
    (5, "é\té"),
    (6, LONG_TEXT + " end"),
    (7, LONG_TEXT + " END"),
    (8, LONG_TEXT + "\r\nend"),
]


def expected_groups() -> dict[int, tuple]:
    corpus = build_corpus(ROWS)
    groups = defaultdict(list)
    for doc_id, text in corpus.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append(doc_id)
    resolved_groups = [
        (min(ids, key=lambda doc_id: (-len(corpus[doc_id]), doc_id)), ids)
        for ids in groups.values()
    ]
    return {
        doc_id: (doc_id, canonical_id, len(ids), doc_id == canonical_id)
        for canonical_id, ids in resolved_groups
        for doc_id in ids
    }


@pytest.mark.parametrize("large", [False, True])
def test_duplicate_groups_match_reference(spark, settings, monkeypatch, large):
    if large:
        settings({"spark.sql.autoBroadcastJoinThreshold": -1})
        monkeypatch.setattr(id_filter, "MAX_WORDS", 1)
    assert (
        collect_by_id(
            exact_dedup.find_duplicate_groups(create_documents_df(spark, ROWS))
        )
        == expected_groups()
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        doc_id: build_corpus(ROWS)[doc_id]
        for doc_id, *_, is_canonical in expected_groups().values()
        if is_canonical
    }
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduped_df).items()
    } == expected
