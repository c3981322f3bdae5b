import pytest

from postsieve.llm import substring_dedup
from tests.llm.support import (
    collect_by_id,
    build_corpus,
    create_documents_df,
    generate_prose,
    make_rows_with_duplicates,
    remove_repeated_spans,
)


@pytest.mark.parametrize(("window", "cramped"), [(20, False), (20, True), (3, True)])
def test_passage_dedup_matches_reference(spark, settings, monkeypatch, window, cramped):
    options = {}
    if cramped:
        options = {"per_anchor": 2}
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            }
        )
        monkeypatch.setattr(substring_dedup, "_AUTOMATON_BYTES", 20_000)
    rows = make_rows_with_duplicates()
    words = {
        doc_id: tuple(text.encode().split())
        for doc_id, text in build_corpus(rows).items()
    }
    expected = {
        doc_id: (
            doc_id,
            len(words[doc_id]),
            removed_spans,
            b" ".join(retained_words).decode(),
        )
        for doc_id, (removed_spans, retained_words) in remove_repeated_spans(
            words, window
        ).items()
    }
    assert (
        collect_by_id(
            substring_dedup.remove_repeated_passages(
                create_documents_df(spark, rows), window, **options
            )
        )
        == expected
    )


def test_deduplicates_megabyte_sized_texts_and_words(spark):
    long_text = " ".join(f"w{n}" for n in range(400_000))
    text_with_long_word = (
        f"{generate_prose(1, 15)} {'x' * 1_500_000} {generate_prose(2, 15)}"
    )
    rows = [
        (1, long_text),
        (2, f"before {long_text} after"),
        (3, text_with_long_word),
        (4, f"{text_with_long_word} after"),
    ]
    actual = collect_by_id(
        substring_dedup.remove_repeated_passages(create_documents_df(spark, rows))
    )
    assert {doc_id: row.removed for doc_id, row in actual.items()} == {
        1: [],
        2: [(1, 400_001)],
        3: [],
        4: [(0, 31)],
    }
    assert (actual[2].kept, actual[4].kept) == ("before after", "after")
