"""Tests for host lists and catalogue documents read in many byte ranges. All corrupt content is synthetic."""

import json
import random
from functools import partial

import pytest

from postsieve.operators.harvest import Harvest
from postsieve.operators.ledger import Ledger
from postsieve.operators.lists import source_claims
from postsieve.plans.catalogue import edit_and_verify, edit_in_place, verify_local_files
from postsieve.scale.stages import run_concurrently
from postsieve.sources import json_objects, local_files
from postsieve.sources.fetches import read_with_suffixes
from postsieve.sources.json_objects import NoJsonObject, read_members
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.storage.tables import load_table
from tests.support.model import Model
from tests.support.rows import assert_same_rows, at, create_df, write_tables


def host_files() -> list[tuple[str | None, bytes]]:
    """Return (charset, content) pairs: host lists, free text, and files whose result depends on one byte or line."""
    rng = random.Random(3)
    line_endings = ["\n", "\r", "\r\n", " \n# é\n"]
    host_list = "".join(
        f"h{rng.randrange(30)}.test{rng.choice(line_endings)}" for _ in range(60)
    )
    free_text = "".join(
        " ".join(f"p{rng.randrange(99)}.test" for _ in range(rng.randint(2, 4)))
        + rng.choice("\n\n\n\r")
        for _ in range(30)
    )
    texts = [
        host_list,
        free_text,
        f"{free_text}only.test\n{free_text}",
        "nothing\n" * 40,
        f"{'x' * 300} long.test \nno\n",
        "a.test",
    ]
    other_charsets = [
        (charset, host_list.encode(charset)) for charset in ("latin-1", "utf-16")
    ]
    return [
        *((None, text.encode()) for text in texts),
        (None, host_list.encode() + b"\xff\n" * 60),
        *other_charsets,
    ]


@pytest.mark.parametrize("rules_in_a_table", [False, True])
def test_split_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, rules_in_a_table
):
    monkeypatch.setattr(local_files, "PART_BYTES", 101)
    monkeypatch.setattr(
        "postsieve.sources.suffixes.MAX_RULES", 0 if rules_in_a_table else 9
    )
    files = dict(enumerate(host_files()))
    for n, (_, body) in files.items():
        (tmp_path / f"{n}.txt").write_bytes(body)
    feeds = [
        (n, f"file {n}", "file", None, None, charset)
        for n, (charset, _) in files.items()
    ]
    payloads = [(n, n, n, 1, at(), None, body) for n, (_, body) in files.items()] * 2
    model = Model(
        write_tables(
            tmp_path / "data",
            feeds=feeds,
            payloads=payloads,
            suffix_rules=[(1, "test")],
        )
    )

    fetches, suffixes = read_with_suffixes(TableReader(spark, model.folder))
    fetches = local_files.with_file_folder(fetches, Folder(spark, str(tmp_path)))
    assert fetches.parts.rdd.getNumPartitions() > 50
    harvest = Harvest.of(fetches, suffixes)
    assert_same_rows(
        source_claims(harvest),
        [(src, host, n) for src, host, _, n, _ in model.source_map_publish()],
    )
    assert_same_rows(Ledger.of(harvest).feed_report(), model.build_feed_report())
    assert_same_rows(
        harvest.quarantine().select("payload_id", "status"), [(6, "undecodable")]
    )


def test_line_numbers_span_splits_and_decode_error_suppresses_other_errors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(local_files, "PART_BYTES", 29)
    lines = [f"bad {n}" if n % 7 == 0 else f"h{n}.test" for n in range(1, 36)]
    path = tmp_path / "_hosts.txt"
    line_errors = [("bad_name", n, f"bad {n}") for n in range(7, 36, 7)]
    for trailing_bytes, expected in (
        (b"", line_errors),
        (b"\n\xff", [("undecodable", None, None)]),
    ):
        path.write_bytes("\r\n".join(lines).encode() + trailing_bytes)
        assert_same_rows(
            verify_local_files(spark, host_file=str(path)).errors.drop(
                "kind", "file_id"
            ),
            expected,
        )


def test_read_members_handles_any_split_boundary_and_rejects_invalid_objects(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_objects, "RANGE_BYTES", 11)
    edge_cases = {
        'a,"}': ["\\", '\\"', "],[", {"b": [1, 2]}],
        "\\" * 13: ',"é😀":{',
        "": None,
        "n": [[], {}],
    }
    valid = '{"a": [1, 2], "b": {"c": 3}, "a": "again", "d": 4}'
    texts = [
        json.dumps(edge_cases, ensure_ascii=False),
        json.dumps(edge_cases, indent=1),
        valid,
        " " * 30 + "{}\n",
    ]
    texts += [
        valid[:-1],
        valid[:-1] + " " * 11 + ",}",
        valid + ", {}",
        valid.replace('"d"', " " * 11 + ', "d"'),
    ]
    texts += [
        valid.replace("3", "NaN"),
        valid.replace("2]", "2}"),
        json.dumps([*range(12)]),
        '"a, b, c, d, e, f"',
        "",
    ]

    def parse_with_spark(n):
        (tmp_path / f"{n}.json").write_text(texts[n])
        try:
            members = sorted(
                read_members(Folder(spark, str(tmp_path / f"{n}.json"))).collect()
            )
        except NoJsonObject as exc:
            return exc.flaw
        assert all(json.loads(member.key) == member.name for member in members)
        return [(member.name, json.loads(member.value)) for member in members]

    def parse_with_stdlib(text):
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return "bad_json"
        return list(value.items()) if isinstance(value, dict) else "not_object"

    assert run_concurrently(
        *(partial(parse_with_spark, n) for n in range(len(texts)))
    ) == list(map(parse_with_stdlib, texts))


def test_part_files_are_read_as_one_document(spark, tmp_path):
    for n, chunk in enumerate(
        ['{"Post": {"hosts": ["a.t', "", 'est"]},\n"Copy": {"hosts": ["a.test"]}}']
    ):
        (tmp_path / f"part-0000{n}").write_text(chunk)
    errors_df = verify_local_files(spark, catalogue_file=str(tmp_path)).errors
    assert_same_rows(
        errors_df.select("service", "error", "host"), [("Copy", "duplicate", "a.test")]
    )


def test_edit_and_verify_applies_successive_batches_to_multi_split_document(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(json_objects, "RANGE_BYTES", 2**14)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    document = {
        f"Service {n}": {"hosts": [f"h{n}.test"], "since": n}
        for n in reversed(range(2000))
    }
    document["Service 7"]["hosts"] = ["z.test", "old fault"]
    path = tmp_path / "own" / "services.json"
    path.parent.mkdir()
    path.write_text(json.dumps(document))
    batches = [
        [
            (1, at(1), "Service 7", ["a.test"]),
            (2, at(1), "New", ["h1999.test"]),
            (3, at(1), "X", [], "", [], "odd"),
        ],
        [(4, at(2), "Service 1500", ["new fault"])],
    ]
    batches = [create_df("service_edits", rows) for rows in batches]
    stages = edit_and_verify(spark, str(path), batches, str(tmp_path / "out"))
    changes = [
        {},
        {
            "Service 7": {"hosts": ["a.test", "old fault", "z.test"], "since": 7},
            "New": {"hosts": ["h1999.test"]},
        },
        {"Service 1500": {"hosts": ["h1500.test", "new fault"], "since": 1500}},
    ]
    errors = [
        ("Service 7", "bad_name", "old fault"),
        ("New", "duplicate", "h1999.test"),
    ]
    errors.append(("Service 1500", "bad_name", "new fault"))
    for stage, change in zip(stages, changes, strict=True):
        document |= change
        assert list(json.loads(path.read_text()).items()) == list(document.items())
        expected = [
            (*error, 0 < n == stage.number)
            for n, error in enumerate(errors[: stage.number + 1])
        ]
        assert_same_rows(
            stage.errors.select("service", "error", "host", "introduced"), expected
        )
        assert not stage.valid and list(path.parent.iterdir()) == [path]
    assert_same_rows(
        load_table(spark, tmp_path / "out" / "stage=1" / "rejected_edits").select(
            "edit_id"
        ),
        [(3,)],
    )

    malformed_json = path.read_text().replace('"since": 900\n', '"since": 9 00\n')
    path.write_text(malformed_json)
    with pytest.raises(NoJsonObject):
        edit_in_place(spark, str(path), batches[0])
    assert path.read_text() == malformed_json
