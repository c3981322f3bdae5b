"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import time

from postsieve.llm.pii import KINDS, find_personal_data, redact
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    build_corpus,
    create_documents_df,
    generate_prose,
)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def get_spans(row, learned: bool) -> list[tuple]:
    return [
        (span.kind, span.start, span.end)
        for span in row.spans
        if span.learned == learned
    ]


def test_rule_based_spans_match_reference(spark):
    fragments = [
        *" .-+@_()\n😀é",
        *(
            "a@b.c",
            "first.last@mail.example",
            "10.0.0.255",
            "1.2.3.256",
            "000000000001.2.3.4",
            "99999999999",
            "7",
        ),
        *(
            "4111111111111111",
            "4111 1111-1111 1111",
            "4111111111111112",
            "+1 (202) 555-0100",
            "+12345",
            " word ",
        ),
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12)))) for n in range(1500)
    ] + EDGE_CASE_ROWS
    actual = collect_by_id(find_personal_data(create_documents_df(spark, rows)).spans)
    expected = {
        doc_id: reference_spans(text) for doc_id, text in build_corpus(rows).items()
    }
    assert {
        doc_id: get_spans(row, learned=False) for doc_id, row in actual.items()
    } == expected


def test_long_runs_do_not_cause_stack_overflow_or_quadratic_runtime(spark):
    runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "1." * 30_000 + "x",
        "a.b-" * 75_000,
    ]
    rows = [(n, f"{run} and me@here.example") for n, run in enumerate(runs)] + [
        (9, "x@y" + ".z" * 150_000)
    ]
    actual = collect_by_id(find_personal_data(create_documents_df(spark, rows)).spans)
    for n, run in enumerate(runs):
        assert get_spans(actual[n], learned=False)[0] == (
            "email",
            len(run) + 5,
            len(run) + 20,
        )
    assert get_spans(actual[9], learned=False) == [("email", 0, 300_003)]


def test_long_number_sequences_with_unit_suffix_are_scanned_in_linear_time(spark):
    runs = [f"1{separator}" * 500_000 + "5kg" for separator in " /()"]
    start_time = time.monotonic()
    findings = find_personal_data(
        create_documents_df(
            spark, [(n, f"{run} me@here.example") for n, run in enumerate(runs)]
        ),
        rounds=1,
    )
    assert [get_spans(row, learned=False) for row in findings.spans.collect()] == [
        [("email", 1_000_004, 1_000_019)]
    ] * 4
    assert time.monotonic() - start_time < 120


def test_matches_distant_whole_word_contexts_and_short_known_values(spark):
    context_word = "direct" + "dialling" * 10
    padding = " " * 100
    phrases = [f"{context_word}{padding}+1 202 555 01{n:02d}" for n in range(30)]
    phrases += [
        f"{context_word}{padding}(303) 555-0200 24h",
        f"in{context_word}{padding}(303) 555-0201",
        "badge k7x9q or k7x9z",
    ]
    known_df = spark.createDataFrame([("k7x9q", "badge")], "value string, kind string")
    actual = collect_by_id(
        find_personal_data(
            create_documents_df(spark, list(enumerate(phrases))),
            rounds=1,
            known=known_df,
        ).spans
    )
    assert [
        phrases[30][start:end] for _, start, end in get_spans(actual[30], learned=True)
    ] == ["(303) 555-0200"]
    assert actual[31].spans == []
    assert [span[:3] for span in actual[32].spans] == [("badge", 6, 11)]


def test_bootstrapping_from_seed_contexts_finds_new_identifiers_each_round(spark):
    seeds = [f"call me on +1 202 555 01{n:02d}" for n in range(60)] + [
        f"write to u{n}@mail.example" for n in range(30)
    ]
    round_one_phrases = [f"call me on (303) 555-02{n:02d}" for n in range(15)] + [
        "write to ada(at)mail(dot)example"
    ]
    new_context_phrases = [f"fax: (303) 555-02{n:02d}" for n in range(15)] + [
        f"fax: +1 202 555 01{n:02d}" for n in range(12)
    ]
    round_two_phrases = ["fax: 404/555-0399"]
    distractors = [f"order number 2025-03-{n:02d}" for n in range(30)] + [
        "order number +1 202 555 0100"
    ]
    phrases = (
        seeds
        + round_one_phrases
        + new_context_phrases
        + round_two_phrases
        + distractors
    )
    docs = create_documents_df(
        spark,
        [
            (n, f"{generate_prose(n, 5)} {phrase} x{generate_prose(n, 5)}")
            for n, phrase in enumerate(phrases)
        ],
    )
    texts = dict(docs.select("doc_id", "text").collect())

    def collect_learned_values(findings) -> set[tuple]:
        rows = findings.spans.collect()
        return {
            (kind, texts[row.doc_id][start:end])
            for row in rows
            for kind, start, end in get_spans(row, True)
        }

    expected_round_one = {("phone", f"(303) 555-02{n:02d}") for n in range(15)} | {
        ("email", "ada(at)mail(dot)example")
    }
    assert (
        collect_learned_values(find_personal_data(docs, rounds=1)) == expected_round_one
    )
    findings = find_personal_data(docs)
    assert collect_learned_values(findings) == expected_round_one | {
        ("phone", "404/555-0399")
    }
    assert {("call me on _", "phone"), ("fax _", "phone")} <= {
        row[:2] for row in findings.patterns.collect()
    }


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "😀 a@b.example or root@10.0.0.1, +1 202 555 0100."),
            (2, "nothing"),
            (3, None),
        ],
    )
    redacted = dict(redact(docs, find_personal_data(docs)).collect())
    assert redacted == {1: "😀 [email] or [email], [phone].", 2: "nothing", 3: ""}


def test_redaction_of_many_spans_preserves_surrounding_text(spark):
    docs = create_documents_df(
        spark,
        [(1, "".join(f"\ufeffé😀 u{n}@mail.example" for n in range(60_000)) + " end")],
    )
    (redacted,) = redact(docs, find_personal_data(docs, rounds=1)).collect()
    assert redacted.text.split("[email]") == ["\ufeffé😀 "] * 60_000 + [" end"]


def test_custom_kind_seeded_with_known_values_finds_all_held_out_values(
    spark, data_folder
):
    docs = spark.read.parquet(f"{data_folder('sf0.1')}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    tokens_by_span = {
        (doc_id, *match.span(1)): match[1]
        for doc_id, text in texts.items()
        for match in re.finditer('token = "([0-9a-f]{40})"', text)
    }
    tokens = sorted(set(tokens_by_span.values()))
    held_out = set(tokens[::5])
    seeds = [(token, "access_token") for token in tokens if token not in held_out]
    known_df = spark.createDataFrame(
        [*seeds, seeds[0], (None, "other"), (tokens[0], None)],
        "value string, kind string",
    )
    rows = find_personal_data(docs, known=known_df).spans.collect()
    actual = {
        (row.doc_id, *span[1:3]): span.learned
        for row in rows
        for span in row.spans
        if span.kind not in KINDS
    }
    assert len(held_out) > 10
    assert (
        actual.items()
        >= {
            span_key: token in held_out for span_key, token in tokens_by_span.items()
        }.items()
    )
    assert all(
        re.fullmatch("[0-9a-fA-F]{40}", texts[doc_id][start:end])
        for doc_id, start, end in actual
    )
    assert all(
        row.spans == sorted(row.spans, key=lambda span: span.kind not in KINDS)
        for row in rows
    )
