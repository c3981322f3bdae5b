import io
import json

import pytest

from postsieve.cli import jobs, main
from postsieve.storage.tables import get_current_version_path, load_table
from tests.support.rows import at, local, write_tables


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs()) > 90


def test_run_saves_and_prints_result(spark, data_folder, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "feed_inventory",
                "--data",
                data_folder("awkward"),
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "run_order" in capsys.readouterr().out
    assert load_table(spark, str(tmp_path / "result")).count() == 22


def test_exit_codes(tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        feeds=[(1, "working", "list"), (2, "silent", "list")],
        payloads=[(1, 1, 1, 1, at(), 200, b"a.test")],
        suffix_rules=[(1, "test")],
        catalogue_files=[(1, at(), "[]")],
    )
    build_args = ["build", "--data", data_dir, "--out", str(tmp_path / "out")]
    assert main([*build_args, "--debug"]) == 2
    assert main([*build_args, "--debug", "--skip-src", "silent"]) == 0
    assert main(build_args) == 1
    assert main(["verify", "--data", data_dir]) == 1
    assert main(["verify", "--data", data_dir, "--only", "host-files"]) == 0


def test_verify_file_validates_single_files(tmp_path, capsys):
    (tmp_path / "good.json").write_text('{"Post": {"hosts": ["post.test"]}}')
    (tmp_path / "hosts.txt").write_text("# kept by hand\npost.test\nnot a host")
    assert main(["verify-file", str(tmp_path / "good.json")]) == 0
    assert main(["verify-file", str(tmp_path / "absent.json")]) == 1
    assert main(["verify-file", str(tmp_path / "hosts.txt")]) == 1
    assert "3|not a host" in capsys.readouterr().out
    with pytest.raises(ValueError, match="single file"):
        main(["verify-file", str(tmp_path)])


def test_edits_accumulate_in_stored_catalogue(spark, tmp_path, monkeypatch):
    edit_args = [
        "edit",
        "Post",
        "--data",
        str(tmp_path),
        "--out",
        str(tmp_path / "out"),
    ]
    monkeypatch.setattr("sys.stdin", io.StringIO(" a.test\n\nb.test\n"))
    assert main([*edit_args, "--host", "b.test", "--type", "free"]) == 0
    assert main([*edit_args, "--stdin", "--server", "mx.test"]) == 0
    (saved,) = spark.read.json(
        get_current_version_path(spark, tmp_path / "out" / "services")
    ).collect()
    assert (saved.hosts, saved.mx_hosts, saved.service_type) == (
        ["a.test", "b.test"],
        ["mx.test"],
        "free",
    )


def test_edit_updates_catalogue_document(spark, tmp_path):
    (tmp_path / "services.json").write_text(
        '{"Post": {"hosts": ["b.test"], "since": 1999}}'
    )
    path_args = [
        "--data",
        str(tmp_path / "services.json"),
        "--out",
        str(tmp_path / "out"),
    ]
    assert main(["edit", "Post", "--host", "a.test", *path_args]) == 0
    saved = (
        local(get_current_version_path(spark, tmp_path / "out")) / "catalogue.json"
    ).read_text()
    assert json.loads(saved) == {"Post": {"hosts": ["a.test", "b.test"], "since": 1999}}


def test_in_place_edit_reports_only_new_errors(tmp_path, capsys):
    document_path = tmp_path / "services.json"
    document_path.write_text('{"Post": {"hosts": ["a.test", "old fault"]}}')
    assert (
        main(["edit", "Other", "--host", "a.test", "--data", str(document_path)]) == 1
    )
    stdout = capsys.readouterr().out
    assert "duplicate" in stdout and "old fault" not in stdout
    assert json.loads(document_path.read_text())["Other"] == {"hosts": ["a.test"]}


def test_malformed_document_is_reported_and_not_modified(tmp_path, caplog):
    document_path = tmp_path / "services.json"
    document_path.write_text('{"cut": ')
    assert main(["edit", "Post", "--host", "a.test", "--data", str(document_path)]) == 2
    assert (
        document_path.read_text() == '{"cut": ' and "is no JSON object" in caplog.text
    )
