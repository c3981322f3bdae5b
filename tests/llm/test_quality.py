import re
from collections import Counter

import pytest

from postsieve.llm.quality import QualityRule, judge, filter_by_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    make_rows_with_duplicates,
    uses_python_udf,
)


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for pos in range(start, start + 8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_every_row(spark):
    rows = [
        *make_rows_with_duplicates(),
        (1, "x\n\nx\n \n \nx \nx\r\n#<>|\n\x85\n\x85"),
        (2, "z " * 8),
        (3, "z " * 9),
    ]
    counts_df = judge(create_documents_df(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_each_low_quality_document_fails_only_the_expected_rule(spark):
    words = generate_prose(1, 90).split()
    texts = {
        "n_words": generate_prose(1, 19),
        "repeat_word_ratio": f"{generate_prose(1, 16)} {generate_prose(2, 68)} {generate_prose(1, 16)}",
        "mean_word_length": " ".join(
            word * 5 if word.startswith("w") else word for word in words
        ),
        "symbol_ratio": " *** ".join(words),
        "stop_word_ratio": " ".join(words[1::3] + words[2::3]),
        "doubled_word_ratio": " ".join(f"{word} {word}" for word in words),
        "dup_line_ratio": generate_prose(1, 90) + "\nmenu" * 7,
        "bullet_line_ratio": "\n".join(f"- {generate_prose(n, 15)}" for n in range(6)),
        "ellipsis_line_ratio": "\n".join(
            f"{generate_prose(n, 15)}..." for n in range(6)
        ),
    }
    actual = collect_by_id(
        judge(create_documents_df(spark, list(enumerate(texts.values()))))
    )
    assert [(actual[n].failed, actual[n].kept) for n in range(len(texts))] == [
        ([signal], False) for signal in texts
    ]


def test_filter_uses_inclusive_bounds_and_preserves_columns(spark):
    exactly_30_percent = (
        f"{generate_prose(1, 15)} x {generate_prose(2, 68)} y {generate_prose(1, 15)}"
    )
    valid_rows = [
        (1, generate_prose(1, 20)),
        (2, exactly_30_percent),
        (None, generate_prose(3, 50)),
    ]
    docs = create_documents_df(spark, valid_rows + EDGE_CASE_ROWS)
    assert filter_by_rules(docs).collect() == docs.collect()[: len(valid_rows)]


def test_rules_are_configurable(spark):
    docs = create_documents_df(spark, [(1, "uno due tre"), (2, "one two three")])
    rules = [QualityRule("stop_word_ratio", at_least=0.3)]
    assert [
        row.doc_id for row in filter_by_rules(docs, rules, stop_words=["uno"]).collect()
    ] == [1]
    assert filter_by_rules(docs, rules=[]).count() == 2
    with pytest.raises(ValueError, match="Unknown quality signal"):
        QualityRule("beauty", at_least=1)


def test_plan_has_no_shuffle_or_python_udf(spark, data_folder):
    quality_df = judge(
        spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")
    )
    assert not uses_python_udf(quality_df)
    assert "Exchange" not in quality_df._jdf.queryExecution().executedPlan().toString()
