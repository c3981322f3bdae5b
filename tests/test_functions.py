"""Tests for row-level functions, using known cases and fuzzing against the standard library."""

import html
import ipaddress
import json
import random
import sys
from contextlib import suppress
from html.entities import html5

import pytest
import regex
from pyspark.sql import functions as F

from postsieve.functions import parsers
from postsieve.functions.encodings import decode_in_jvm, idna_host
from postsieve.functions.hosts import (
    extract_email_host,
    has_host_syntax,
    is_valid_curated_name,
    extract_hosts_from_text,
)
from postsieve.functions.ipv4 import NON_PUBLIC_NETWORKS, is_public_ipv4
from postsieve.functions.markup import decode_entities
from postsieve.functions.patterns import (
    apply_chain,
    checked_pattern,
    register_python_patterns,
)
from postsieve.functions.sql import literal
from postsieve.functions.text import WHITE_SPACE
from postsieve.sources.feeds import DEFAULT_PAGE_PATTERN
from postsieve.sources.suffixes import SuffixRules
from tests.support import model
from tests.support.rows import evaluate


def generate_random_texts(tokens, count=2000, max_tokens=8):
    rng = random.Random(7)
    return [
        tokens[0][:0].join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


def assert_cases(expression, cases, value_type="string"):
    assert dict(zip(cases, evaluate(expression, cases, value_type))) == cases


def assert_matches_reference(expression, reference_fn, values, value_type="string"):
    assert_cases(
        expression, {value: reference_fn(value) for value in values}, value_type
    )


def test_sql_literals_round_trip_arbitrary_text(spark):
    texts = generate_random_texts(
        [
            "'",
            "\\",
            "$",
            "{",
            "${env:HOME}",
            "%",
            "_",
            "u0041",
            "\n",
            '"',
            "é",
            "--",
            "\0",
        ],
        300,
    )
    assert (
        spark.sql(f"SELECT array({', '.join(map(literal, texts))})").first()[0] == texts
    )


def test_white_space_matches_unicode_property():
    assert list(WHITE_SPACE) == regex.findall(
        r"\p{White_Space}", "".join(map(chr, range(sys.maxunicode)))
    )


def test_host_validation():
    normal_rules = [
        (rule, "normal")
        for rule in ("com", "org", "at", "uk", "co.uk", "ar", "com.ar", "jp")
    ]
    rules = SuffixRules(
        [*normal_rules, ("kobe.jp", "wildcard"), ("city.kobe.jp", "exception")]
    )
    valid = "example.com sub.example.co.uk my-domain.org xn--example-9q9a.com 163.com x.com.ar x.a.kobe.jp"
    valid += " city.kobe.jp kobe.jp a..bc.com"
    invalid = "not_a_domain .example.com invalid.. . .. - mail.school22.at com.ar a.kobe.jp foo.nope a.b..com"
    cases = dict.fromkeys(valid.split(), True) | dict.fromkeys(
        [*invalid.split(), "", "a.com\n"], False
    )
    assert_cases(rules.is_valid_host("x"), cases)


def test_host_syntax_matches_reference_for_long_and_ambiguous_suffixes():
    hosts = [
        "a1." + suffix
        for suffix in generate_random_texts(
            [".", ".", "b", "-", "c" * 30, "d" * 60, "e" * 62], 5000, 10
        )
    ]
    assert 500 < sum(map(model.well_formed, hosts)) < 4500
    assert_matches_reference(has_host_syntax("x"), model.well_formed, hosts)


def test_very_long_input_does_not_cause_stack_overflow():
    host = "x" + ".ab" * 200_000
    assert evaluate(
        f"array({has_host_syntax('x')}, {is_valid_curated_name('x')})",
        [host, host + "!"],
    ) == [
        [True, True],
        [False, False],
    ]
    assert evaluate(parsers.json_entries("x"), [json.dumps(['"a' * 200_000])]) == [
        ['"a' * 200_000]
    ]


def test_curated_name_validation_matches_reference():
    assert_matches_reference(
        is_valid_curated_name("x"),
        model.good_name,
        generate_random_texts([".", "-", "A", "b2", "c" * 63, ".ok", "\n"]),
    )


def test_host_extraction_consumes_both_delimiters():
    cases = {
        'at "example.com" or "Test.org"': ["example.com", "Test.org"],
        "a.com b.com c.com d.com": ["b.com"],
        "no": [],
    }
    assert_cases(extract_hosts_from_text("x"), cases)


def test_email_hosts_are_lowercased_by_unicode_rules():
    addresses = generate_random_texts(
        ["@", "@", " ", ".", ",", ";", "\t", "Ab", "İ", "Σ", "ẞ"]
    )
    assert_matches_reference(
        extract_email_host("x"),
        lambda address: model.normal(address.partition("@")[2]) or None,
        addresses,
    )


def test_line_entries_preserve_line_numbers():
    cases = {
        "# c\nexample.com\n\r\n tëst.org \rx # y": [
            None,
            "example.com",
            None,
            "tëst.org",
            "x # y",
        ]
    }
    assert_cases(parsers.line_entries("x"), cases)


def test_socket_entries_use_first_host_line():
    assert_cases(
        parsers.socket_entries("x"),
        {"Head\nDa.com,b.com\nDc.com": ["a.com", "b.com"], "XDa.com": [], "D": [""]},
    )


def test_extract_hash_lines():
    assert_cases(
        parsers.extract_hash_lines("x"),
        {f"\n{'A' * 40}\nno\n{'g' * 40}\n{'b' * 41} x": ["a" * 40, "b" * 41 + " x"]},
    )


def test_json_entries_for_known_structures():
    cases = {
        '["a.com", 123, null, "b.org"]': ["a.com", "b.org"],
        '{"domains": ["a.com"]}': ["a.com"],
        '{"domains": []}': [],
        '{"email": "user@example.com"}': ["example.com"],
        '{"email": "invalid_email"}': ["email"],
    }
    assert_cases(
        parsers.json_entries("x"),
        cases | dict.fromkeys(["[]", "{}", '{"key": "v"}', "7", "not json"]),
    )


def test_json_entries_match_reference_for_corrupted_documents():
    rng = random.Random(3)
    valid_documents = [
        '["a\\"", 1.5, null, [true], "\\u00e9"]',
        '{"domains": ["a", {"b": 0}], "email": "u@b.c"}',
        '{"email": "u@b.c"}',
    ]
    noise = [*"[]{}\",:\\'0-e \t\n\x0c/", "", ',"end"]', "NaN"]
    documents = []
    for text in rng.choices(valid_documents, k=4000):
        offset = rng.randrange(len(text) + 1)
        documents.append(
            text[:offset] + rng.choice(noise) + text[offset + rng.randint(0, 2) :]
        )
    assert_matches_reference(parsers.json_entries("x"), model.json_strings, documents)


def test_csv_column_extraction_matches_reference():
    def extract_second_field(text):
        return [None, "".join(model.parse_csv_fields(text.split("\n")[1])[1:2]) or None]

    texts = [
        "id,domain\n" + line
        for line in generate_random_texts([",", ",", '"', '"', "a", " b"])
    ]
    assert_matches_reference(
        parsers.extract_csv_column("x", "domain"), extract_second_field, texts
    )


@pytest.mark.parametrize(
    ("patterns", "page", "finds"),
    [
        (
            [DEFAULT_PAGE_PATTERN],
            "<option>@example.com (PW)</option><option>test.org</option>",
            ["example.com", "test.org"],
        ),
        (
            ["<div>(.+?)</div>", r"[a-z]+\.[a-z]+"],
            "out.com <div>a\rb.com</div>",
            ["b.com"],
        ),
        (["<span>(.+)</span>"], "<div>example.com</div>", []),
        (["(unclosed"], "(unclosed", []),
        ([r"\p{L}+"], "only Java knows this", []),
        (["<b>([a-z.]{,20})</b>"], "<b>a.test</b>", ["a.test"]),
        (["(?P<q>[a-z.]+)=(?P=q)"], "a.test=a.test", ["a.test"]),
        (["{(.+?)}", "[a-z.]+"], "{a.test} {b.test}", ["a.test", "b.test"]),
        (["[^][a]+"], "x]y[za", ["x", "y", "z"]),
        (["x*?"], "x", ["", "x", ""]),
    ],
)
def test_pattern_chains(spark, patterns, page, finds):
    register_python_patterns(spark)
    assert evaluate(apply_chain("x", list(map(checked_pattern, patterns))), [page]) == [
        finds
    ]


@pytest.mark.filterwarnings("ignore:Possible:FutureWarning")
def test_jvm_regex_results_match_python():
    tokens = [
        *"aaAb.()|^$?*+-&]{}é",
        "(?:",
        "(?=",
        "(?!",
        "(?P<n>",
        "(?i)",
        "(?s)",
        "[",
        "[^",
        "{1,2}",
        r"\s",
        r"\W",
    ]
    valid_patterns = filter(
        None, map(checked_pattern, generate_random_texts(tokens, 80_000, 7))
    )
    jvm_patterns = list({pattern for pattern in valid_patterns if pattern.java_regex})
    page = "aAb a-b&]\r\n{a}é É\x85 \N{GRINNING FACE}ab aab\n"
    extract_expr = f"regexp_extract_all({literal(page)}, x.regex, x.grouped)"
    cases = [(pattern.java_regex, min(pattern.groups, 1)) for pattern in jvm_patterns]
    assert len(jvm_patterns) > 2000
    actual = evaluate(extract_expr, cases, "struct<regex: string, grouped: int>")
    assert dict(zip(jvm_patterns, actual)) == {
        pattern: model.extract_page_matches(page, [pattern.regex])
        for pattern in jvm_patterns
    }


def test_entity_decoding_matches_html_unescape():
    code_points = [
        *range(300),
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F600,
        0x1FFFF,
        0x110000,
        10**30,
    ]
    texts = [f"a&{name}b" for name in html5] + [
        f"&#{n};&#x{n:X}g&#00000000{n}" for n in code_points
    ]
    texts += generate_random_texts(
        ["&", "#", "x", ";", "4", "6", "amp", "not", "in", "-", " "], 1000
    )
    assert_matches_reference(decode_entities("x"), html.unescape, texts)


def test_ascii_only_entity_table_covers_all_host_characters():
    entities = [f"&{name}" for name, text in html5.items() if text.lower().isascii()]
    assert_matches_reference(
        decode_entities("x", ascii_only=True), html.unescape, entities
    )


@pytest.mark.parametrize("charset", ["UTF8", "us-ascii", "latin-1"])
def test_decoding_is_strict(charset):
    def decode(data):
        with suppress(UnicodeError):
            return data.decode(charset)

    tokens = [
        bytes([n])
        for n in b"a\x00\x80\x8f\x90\x9f\xa0\xbb\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5"
    ]
    assert_matches_reference(
        decode_in_jvm("x", charset),
        decode,
        generate_random_texts(tokens, 8000, 4),
        "binary",
    )


def test_idna_host_encoding():
    cases = {
        "tëst.example": "xn--tst-jma.example",
        "straße\N{IDEOGRAPHIC FULL STOP}example": "strasse.example",
        "under_score.example": "under_score.example",
    }
    assert_cases(
        idna_host("x"), cases | dict.fromkeys(["a..b", "ä..b", "x" * 64, None])
    )


def test_is_public_ipv4_at_network_boundaries():
    def is_public(text):
        with suppress(ValueError):
            address = ipaddress.IPv4Address(text)
            return not (
                address.is_private or address.is_reserved or address.is_multicast
            )
        return False

    bounds = [
        int(ipaddress.IPv4Network(network)[index])
        for network in NON_PUBLIC_NETWORKS
        for index in (0, -1)
    ]
    addresses = [
        str(ipaddress.IPv4Address((bound + offset) % 2**32))
        for bound in bounds
        for offset in range(-1, 12)
    ]
    assert_matches_reference(
        F.expr(is_public_ipv4("x")),
        is_public,
        [*addresses, "100.64.0.1", "8.8.8.08", "8.8.8", "no"],
    )
