"""Tests for build outputs and the conditions under which they are published."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from postsieve.operators import harvest, ledger
from postsieve.plans import lists, parsing, releases
from postsieve.plans.build import BuildOptions, FeedWithoutResult, build_lists
from postsieve.plans.incremental import HostStore, list_build_incremental
from postsieve.sources.fetches import read_with_suffixes
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder, VersionedDirectory
from tests.support.model import Model, group_by_key, sha1
from tests.support.rows import (
    assert_same_rows,
    at,
    counting_jobs,
    read_file_text,
    create_df,
    local,
    collect_tuples,
    write_tables,
)

BODIES = {
    ("grey", "greylist"): b"grey.test\nboth.test\nunnamed.test",
    ("allow", "whitelist"): b"good.test\nboth.test",
    ("x", "list"): b"live.test\ndead.test\ndead.test\ngood.test\ngrey.test",
    ("x/y", "list"): b"live.test",
    ("hashes", "sha1"): f"{sha1('hidden.test')}\n{sha1('good.test')}".encode(),
}
TABLES = {
    "feeds": [(n, *feed) for n, feed in enumerate(BODIES)],
    # The last payload body is synthetic and deliberately undecodable.
    "payloads": [
        (n, n, n, 1, at(4 - n), 200, body) for n, body in enumerate(BODIES.values())
    ]
    + [(9, 9, 2, 1, at(0), 200, b"\xff")],
    "suffix_rules": [(1, "test")],
    "dns_lookups": [
        (1, "live.test", "MX", at(), "ok", []),
        (2, "live.test", "A", at(), "ok", ["100.64.0.1"]),
    ],
}
LISTED_HOSTS = ["dead.test", "live.test"]
GREYLISTED_HOSTS = ["both.test", "grey.test", "unnamed.test"]
SOURCE_HOST_LINES = [
    "x:dead.test",
    "x:dead.test",
    "x:good.test",
    "x:grey.test",
    "x:live.test",
    "x/y:live.test",
]


def expected_hashes(*hosts):
    return sorted(map(sha1, ["hidden.test", *hosts]))


def read_published_files(folder: Folder) -> dict[str, list[str]]:
    """Return the lines of each text file, asserting that its JSON counterpart matches."""
    text_files = {
        path.stem: read_file_text(path).splitlines()
        for path in local(folder.path).glob("*.txt")
    }
    json_files = {
        path.stem: json.loads(read_file_text(path))
        for path in local(folder.path).glob("*.json")
    }
    assert json_files == {
        stem: lines
        for stem, lines in text_files.items()
        if not stem.endswith("source_map")
    }
    return text_files


@pytest.fixture
def data(tmp_path):
    return lambda **overrides: write_tables(
        tmp_path / "-".join(["data", *overrides]), **TABLES | overrides
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_build_publishes_all_files_and_rerun_replaces_them(spark, data, out):
    options = BuildOptions(
        add_grey=True, verify_mx=True, list_no_mx=True, source_map=True
    )
    folder = build_lists(spark, data(), out, options).folder
    assert read_published_files(folder) == {
        "domains": LISTED_HOSTS,
        "domains_sha1": expected_hashes(*LISTED_HOSTS),
        "domains_mx": ["live.test"],
        "domains_source_map": SOURCE_HOST_LINES,
        "domains_strict": sorted(LISTED_HOSTS + GREYLISTED_HOSTS),
        "domains_strict_sha1": expected_hashes(*LISTED_HOSTS, *GREYLISTED_HOSTS),
        "domains_strict_mx": sorted(["live.test", *GREYLISTED_HOSTS]),
        "domains_strict_source_map": [f"greylist:{host}" for host in GREYLISTED_HOSTS]
        + SOURCE_HOST_LINES,
    }
    quarantine_df, no_mx_df, overrides_df = (
        spark.read.parquet((folder / name).path)
        for name in ("quarantine", "no_mx", "overrides_no_mx")
    )
    assert collect_tuples(quarantine_df) == [(9, 2, at(0), "undecodable", b"\xff")]
    assert collect_tuples(no_mx_df) == [("dead.test", "not_looked_up")]
    assert_same_rows(overrides_df.select("host"), zip(["good.test", *GREYLISTED_HOSTS]))

    build_lists(spark, data(), out, BuildOptions(keep_grey=True))
    assert read_published_files(VersionedDirectory(Folder(spark, out)).latest()) == {
        "domains": ["dead.test", "grey.test", "live.test"],
        "domains_sha1": expected_hashes(*LISTED_HOSTS, "grey.test"),
    }


def test_unchanged_build_skips_publish_unless_quiet(spark, data, out):
    padded_hash_payload = (8, 8, 4, 1, at(), 200, b"a" * 40 + b" ")
    data_dir = data(payloads=[*TABLES["payloads"], padded_hash_payload])
    first_build = build_lists(spark, data_dir, out)
    assert first_build.published and collect_tuples(first_build.summary) == [
        (2, 4, 0, 2, 0, 4, 0, True)
    ]
    files_before = set(local(out).rglob("*"))
    second_build = build_lists(spark, data_dir, out)
    assert not second_build.published and collect_tuples(second_build.summary) == [
        (2, 4, 0, 0, 0, 0, 0, False)
    ]
    assert set(local(out).rglob("*")) == files_before
    assert build_lists(spark, data_dir, out, BuildOptions(quiet=True)).published


def test_previous_list_is_read_only_if_digest_differs(spark, data, out):
    def corrupt_file(name):
        for part_file in (
            local(VersionedDirectory(Folder(spark, out)).latest().path) / name
        ).glob("part-*"):
            part_file.write_text(
                "Made-up damage, which fails the file's checksum if it is read."
            )

    build_lists(spark, data(), out)
    corrupt_file("domains.txt")
    extra_hash_dir = data(
        payloads=[*TABLES["payloads"], (8, 8, 4, 1, at(), 200, b"a" * 40)]
    )
    assert collect_tuples(build_lists(spark, extra_hash_dir, out).summary) == [
        (2, 4, 0, 0, 0, 1, 0, True)
    ]
    renamed_host_dir = data(
        payloads=[
            (*row[:-1], row[-1].replace(b"dead", b"daed")) for row in TABLES["payloads"]
        ]
    )
    assert collect_tuples(build_lists(spark, renamed_host_dir, out).summary) == [
        (2, 3, 0, 1, 1, 1, 2, True)
    ]
    corrupt_file("domains.txt")
    corrupt_file("domains_sha1.txt")
    assert collect_tuples(
        lists.list_publish_if_changed(spark, renamed_host_dir, out)
    ) == [(2, 3, 1, 0, 0, 0, 0, False)]


def test_spark_job_count_is_bounded_regardless_of_output_file_count(spark, data_folder):
    for options in (BuildOptions(quiet=True), BuildOptions(quiet=True, add_grey=True)):
        with counting_jobs(spark) as started_jobs:
            build_lists(spark, data_folder("sf0.001"), options=options)
        assert len(started_jobs) <= 20


@pytest.mark.parametrize("source_map", [False, True])
def test_build_computes_poll_stops_once(spark, data, monkeypatch, source_map):
    eval_count = spark.sparkContext.accumulator(0)
    mark_stops = harvest.mark_stops
    counting_udf = F.udf(
        lambda used: eval_count.add(1) or used, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        harvest,
        "mark_stops",
        lambda df: mark_stops(df).withColumn("used", counting_udf("used")),
    )
    data_dir = data(
        feeds=[(7, "rotating", "list", None, True)],
        payloads=[(7, 7, 7, 1, at(), 200, b"a.test")],
    )
    build_lists(
        spark, data_dir, options=BuildOptions(source_map=source_map, add_grey=True)
    )
    assert eval_count.value == 1


def test_export_writes_only_plain_files_and_rerun_overwrites_them(spark, data, out):
    special_chars_payload = (8, 8, 4, 1, at(), 200, b"a" * 40 + b' "\\\t\x0b\x1f\x7f ')
    for payloads in (
        [*TABLES["payloads"], special_chars_payload],
        TABLES["payloads"][1:],
    ):
        model = Model(data(payloads=payloads))
        assert_same_rows(
            lists.plain_files_export(spark, model.folder, out),
            model.plain_files_export(),
        )
        actual = {path.name: path.read_bytes() for path in local(out).iterdir()}
        assert len(actual) == 14 and actual == {
            name: content for name, (_, content) in model.plain_files().items()
        }


def test_single_feed_build_publishes_when_unchanged_and_omits_mx_files_if_no_host_fails(
    spark, data, out
):
    previous_lines = [
        (at(), "domains.txt", "live.test"),
        (at(), "domains_sha1.txt", sha1("live.test")),
    ]
    build = build_lists(
        spark,
        data(published_lines=previous_lines),
        out,
        BuildOptions(only_src="x/y", verify_mx=True, debug=True),
    )
    assert not build.summary.first().changed
    assert read_published_files(build.folder) == {
        "domains": ["live.test"],
        "domains_sha1": [sha1("live.test")],
    }


def test_debug_mode_fails_on_empty_feed_without_publishing(spark, data, out):
    feeds = [*TABLES["feeds"], (7, "silent", "json"), (8, "quiet-allow", "whitelist")]
    with pytest.raises(FeedWithoutResult, match="from silent$"):
        build_lists(spark, data(feeds=feeds), out, BuildOptions(debug=True))
    assert not local(out).exists()


def test_build_supports_python_udf_parser(spark, data, out):
    spark.udf.register(
        "split_at_bars", lambda text: text and text.split("|"), "array<string>"
    )
    data_dir = data(
        feeds=[*TABLES["feeds"], (7, "piped", "bars")],
        payloads=[
            *TABLES["payloads"],
            (7, 7, 7, 1, at(), 200, b"Bar.test|good.test|junk"),
        ],
    )
    options = BuildOptions(
        quiet=True, parsers={"bars": lambda text, feeds: f"split_at_bars({text})"}
    )
    assert read_published_files(build_lists(spark, data_dir, out, options).folder)[
        "domains"
    ] == ["bar.test", *LISTED_HOSTS]


def test_local_files_override_remote_lists(spark, data, out, tmp_path):
    (tmp_path / "hosts.txt").write_text("# mine\nmine.test\n")
    (tmp_path / "allow.txt").write_text("")
    paths = {
        f"{kind}_file": str(tmp_path / name)
        for kind, name in [
            ("host", "hosts.txt"),
            ("allow", "allow.txt"),
            ("grey", "absent"),
        ]
    }
    folder = build_lists(spark, data(), out, BuildOptions(quiet=True, **paths)).folder
    assert read_published_files(folder)["domains"] == sorted(
        [*LISTED_HOSTS, "good.test", "grey.test", "mine.test"]
    )
    assert_same_rows(
        spark.read.parquet((folder / "quarantine").path).select("status"),
        zip(["missing", "undecodable"]),
    )


def test_build_from_files_uses_per_feed_encoding(spark, data, out, tmp_path):
    feeds = [
        (5, "own", "file"),
        (6, "own-allow", "whitelist_file", None, None, "utf-16", None, True),
    ]
    file_payloads = [
        (n, n, feed_id, 1, at(), None, b"table.test")
        for n, feed_id in enumerate([5, 5, 5, 5, 6, 6], 20)
    ]
    files_dir = tmp_path / "files"
    files_dir.mkdir()
    for payload_id, body in {
        20: b"mine.test",
        21: b"",
        22: b"\xfe",
        24: "dead.test".encode("utf-16"),
        99: b"x.test",
    }.items():
        (files_dir / f"{payload_id}.txt").write_bytes(body)
    data_dir = data(
        feeds=TABLES["feeds"] + feeds, payloads=TABLES["payloads"] + file_payloads
    )
    hosts_df = lists.list_build_from_files(spark, data_dir, str(files_dir), out)
    assert_same_rows(
        hosts_df.select("host"),
        zip(["good.test", "grey.test", "live.test", "mine.test"]),
    )
    quarantine_df = spark.read.parquet(
        (VersionedDirectory(Folder(spark, out)).latest() / "quarantine").path
    )
    assert_same_rows(
        quarantine_df.select("payload_id", "status"),
        [(9, "undecodable"), (22, "undecodable"), (23, "missing")],
    )


def test_host_store_handles_early_stop_crash_and_late_arriving_days(
    spark, data, out, monkeypatch
):
    def open_store():
        return HostStore(Folder(spark, out))

    fetches, suffixes = read_with_suffixes(TableReader(spark, data()))
    recent_fetches = replace(
        fetches, payloads=fetches.payloads.where("payload_id <= 2")
    )
    assert (
        open_store().catch_up(recent_fetches, suffixes, days_per_batch=1, stop_after=1)
        == 1
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        failing_store = open_store()
        patch.setattr(failing_store.loaded_polls, "upsert", lambda *args: 1 / 0)
        failing_store.catch_up(fetches, suffixes)
    assert open_store().catch_up(fetches, suffixes) == 1
    assert open_store().catch_up(fetches, suffixes) == 0
    assert_same_rows(
        open_store().publish(),
        [("dead.test", at(2), at(2), 2), ("live.test", at(1), at(2), 2)],
    )
    assert read_published_files(open_store().releases.latest()) == {
        "domains": LISTED_HOSTS,
        "domains_sha1": expected_hashes(*LISTED_HOSTS),
    }


def test_late_arriving_payloads_replace_results_of_loaded_poll(spark, data, out):
    feeds = [*TABLES["feeds"], (7, "rotating", "list", None, True), (8, "socket", "ws")]
    frames = [(40, seq, at(), "Dframed.test") for seq in range(3)]
    early = [
        (21, 20, 7, 1, at(1), 200, b"a.test"),
        (32, 30, 7, 2, at(3), 200, b"gone.test\nlive.test"),
    ]
    early += [*TABLES["payloads"], (40, 40, 8, 1, at(1))]
    # The empty first round of poll 30 stops that poll, so its second round is now discarded.
    late = [
        (22, 20, 7, 2, at(2), 200, b"a.test\nb.test"),
        (31, 30, 7, 1, at(0), 200, b""),
    ]
    late.append((50, 4, 4, 2, at(1), 200, sha1("late.test").encode()))
    for payloads, socket_frames in [
        (early, frames[:2]),
        (early + late, frames),
        (early + late * 2, frames),
    ]:
        model = Model(data(feeds=feeds, payloads=payloads, socket_frames=socket_frames))
        assert_same_rows(
            list_build_incremental(spark, model.folder, out),
            model.list_build_incremental(),
        )
        published = read_published_files(
            HostStore(Folder(spark, out)).releases.latest()
        )
        assert published["domains_sha1"] == [row[0] for row in model.hash_list_build()]
    assert published["domains"] == [
        "a.test",
        "b.test",
        "dead.test",
        "framed.test",
        "live.test",
    ]


def test_host_store_reflects_pattern_changes_removed_feeds_and_suffix_rule_changes(
    spark, data, out
):
    page = b"<b>wrong.test</b><i>right.test</i><i>other.zz</i>"
    payloads = [
        (1, 1, 1, 1, at(), 200, page),
        (2, 2, 2, 1, at(), 200, b"gone.test\nother.zz"),
    ]
    payloads.append((3, 3, 3, 1, at(), 200, b"right.test"))
    feed_by_tag = {
        tag: (1, "page", "html", None, None, None, [f"<{tag}>([^<]+)"]) for tag in "bi"
    }
    for feeds, rules, hosts in [
        (
            [feed_by_tag["b"], (2, "list", "list"), (3, "allow", "whitelist")],
            ["test"],
            ["gone.test", "wrong.test"],
        ),
        ([feed_by_tag["i"]], ["test"], ["right.test"]),
        ([feed_by_tag["i"]], ["zz"], ["other.zz"]),
    ]:
        data_dir = data(feeds=feeds, payloads=payloads, suffix_rules=enumerate(rules))
        assert_same_rows(
            list_build_incremental(spark, data_dir, out),
            [(host, at(), at(), 1) for host in hosts],
        )


def test_repeated_regex_group_extracts_all_hosts_from_large_page(spark, data, out):
    hosts = [f"h{n}.test" for n in range(2000)]
    page = (
        "<ul>" + "".join(f"<li>@{host}</li>{' ' * 500}\n" for host in hosts) + "</ul>"
    )
    data_dir = data(
        feeds=[
            (1, "long", "html", None, None, None, [r"<ul>((?:.|\n)+)</ul>", "@([^<]+)"])
        ],
        payloads=[(1, 1, 1, 1, at(), 200, page.encode())],
    )
    assert len(page) > 10**6
    assert_same_rows(
        parsing.html_entries(spark, data_dir),
        [(1, n, host) for n, host in enumerate(hosts, 1)],
    )
    assert read_published_files(build_lists(spark, data_dir, out).folder)[
        "domains"
    ] == sorted(hosts)


def test_build_writes_feed_report_and_warns_on_empty_feeds(spark, data, out, caplog):
    data_dir = data(
        feeds=[*TABLES["feeds"], (7, "silent", "json"), (8, "redesigned", "html")],
        payloads=[*TABLES["payloads"], (8, 8, 8, 1, at(), 200, b"<p>moved</p>")],
    )
    build = build_lists(spark, data_dir, out)
    assert_same_rows(
        spark.read.parquet((build.folder / "feed_report").path),
        Model(data_dir).build_feed_report(),
    )
    warnings = sorted(
        record.message for record in caplog.records if record.levelname == "WARNING"
    )
    assert warnings == ["Feed redesigned: no_result", "Feed silent: not_fetched"]


def test_plain_files_are_used_as_previous_release_with_custom_stem(
    spark, data, out, tmp_path
):
    (tmp_path / "burners.txt").write_text("dead.test \r\n\nlive.test")
    options = BuildOptions(stem="burners", previous=str(tmp_path))
    first_build = build_lists(spark, data(), out, options)
    assert collect_tuples(first_build.summary) == [(2, 3, 0, 0, 0, 3, 0, True)]
    assert read_published_files(first_build.folder) == {
        "burners": LISTED_HOSTS,
        "burners_sha1": expected_hashes(*LISTED_HOSTS),
    }
    assert not build_lists(spark, data(), out, BuildOptions(stem="burners")).published
    (tmp_path / "burners_sha1.txt").write_text(
        "\n".join(expected_hashes(*LISTED_HOSTS))
    )
    assert not build_lists(
        spark, data(), str(tmp_path / "elsewhere"), options
    ).published


def test_archive_recovers_interrupted_release_from_its_own_files(
    spark, data, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        mark = Folder.mark
        patch.setattr(releases, "pin", lambda df: df.limit(3))
        patch.setattr(
            Folder,
            "mark",
            lambda folder, *args: (
                1 / 0 if folder.name == "archived" else mark(folder, *args)
            ),
        )
        releases.release_archive(spark, data(), out)

    late_data_dir = data(
        payloads=[*TABLES["payloads"], (7, 7, 2, 1, at(1), 200, b"late.test")]
    )
    with pytest.raises(ValueError, match="already has a release"):
        releases.release_archive(spark, late_data_dir, out, released_at=at(4))
    releases.release_archive(spark, late_data_dir, out)
    first_release = collect_tuples(releases.release_archive(spark, data()))
    second_release = collect_tuples(
        releases.release_archive(
            spark, late_data_dir, released_at=at(4, microseconds=1)
        )
    )
    assert_same_rows(
        TableReader(spark, out)["published_lines"], first_release + second_release
    )


def test_archive_preserves_externally_written_release(spark, data, out):
    external_rows = [(at(0), "domains.txt", "dead.test")]
    create_df("published_lines", external_rows).write.parquet(
        TableReader(spark, out).path("published_lines")
    )
    added_rows = collect_tuples(releases.release_archive(spark, data(), out))
    assert (at(4), "domains.txt", "dead.test") in added_rows
    assert_same_rows(
        TableReader(spark, out)["published_lines"], external_rows + added_rows
    )


def test_release_archive_is_idempotent_and_passes_audit(spark, data, out):
    releases.release_archive(spark, data(), out)
    rows_by_file = group_by_key(
        collect_tuples(releases.release_archive(spark, data(), out)),
        lambda row: row[:2],
    )
    assert {
        key: sorted(row[2] for row in rows) for key, rows in rows_by_file.items()
    } == {
        (at(4), "domains.txt"): LISTED_HOSTS,
        (at(4), "domains_strict.txt"): sorted(LISTED_HOSTS + GREYLISTED_HOSTS),
        (at(4), "domains_mx.txt"): ["live.test"],
        (at(4), "domains_sha1.txt"): expected_hashes(*LISTED_HOSTS),
        (at(4), "domains_source_map.txt"): sorted(SOURCE_HOST_LINES),
    }
    assert releases.release_audit(spark, out).isEmpty()


def test_host_hash_and_feed_aggregation_avoids_sort_aggregate(
    spark, data_folder, monkeypatch
):
    monkeypatch.setattr(ledger, "pin_measured", lambda df, **digests: (df, digests))
    totals_df = ledger.Ledger.of(
        harvest.Harvest.read(TableReader(spark, data_folder("awkward")))
    ).rows
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
