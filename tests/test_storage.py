import json
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from postsieve.plans.file_sets import FileSet
from postsieve.scale.stages import run_concurrently, materialise_to_parquet
from postsieve.storage.folders import (
    Folder,
    VersionedDirectory,
    releasing_steps,
    get_shared_dir,
)
from postsieve.storage.tables import (
    DailyTable,
    KeyedTable,
    AppendOnlyTable,
    load_table,
    save_table,
)
from postsieve.storage.text_files import TextFileLayout, read_lines, write_single_file
from tests.support.rows import (
    assert_same_rows,
    at,
    get_file_sizes,
    read_file_text,
    create_df,
    local,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "with space"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_new_version_is_visible_only_after_commit(spark, folder):
    save_table(create_df(KEY_VALUE_SCHEMA, [("a", 1)]), folder)
    with pytest.raises(ZeroDivisionError), VersionedDirectory(
        folder
    ).writing() as uncommitted_dir:
        create_df(KEY_VALUE_SCHEMA, [("b", 2)]).write.parquet(uncommitted_dir.path)
        raise ZeroDivisionError
    assert_same_rows(load_table(spark, folder.path), [("a", 1)])
    save_table(create_df(KEY_VALUE_SCHEMA, [("c", 3)]), folder)
    assert_same_rows(load_table(spark, folder.path), [("c", 3)])


def test_json_records_round_trip(folder):
    rows = [(at(microseconds=1), 'a\n"\0é', []), (None, "", None)]
    assert_same_rows(
        save_table(
            create_df("time timestamp, text string, items array<string>", rows),
            folder,
            "json",
        ),
        rows,
    )


def test_appending_existing_version_overwrites_it(folder):
    table = AppendOnlyTable(folder, KEY_VALUE_SCHEMA, "value")
    for version, row in [(0, ("a", 1)), (1, ("lost", 2)), (1, ("b", 2))]:
        table.append(create_df(KEY_VALUE_SCHEMA, [row]), version)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(before=1), [("a", 1)])


def test_compaction_preserves_upserts_and_deletes(folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], max_pieces=2, buckets=1)
    changes = [
        [("a", 1, False), ("b", 1, False), ("c", 1, False)],
        [("a", None, True)],
        [("b", None, False)],
        [("d", 4, False)],
    ]
    for rows in changes:
        table.upsert(create_df(f"{KEY_VALUE_SCHEMA}, deleted boolean", rows))
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), [("b", None), ("c", 1), ("d", 4)])
    assert_same_rows(
        table.read(before=2, matching=create_df("key string", zip("aab"))), [("b", 1)]
    )


def test_compacting_small_upserts_skips_large_file_and_preserves_tombstones(folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], max_pieces=3, buckets=1)
    rows = [(str(n), n) for n in range(20_000)]
    table.upsert(create_df(KEY_VALUE_SCHEMA, rows))
    (large_file,) = table.read().inputFiles()
    for n in range(5):
        table.upsert(
            create_df(
                f"{KEY_VALUE_SCHEMA}, deleted boolean",
                [(str(n), None, True), ("7", -n, False)],
            )
        )
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) == 3
    )
    assert_same_rows(table.read(), (dict(rows[5:]) | {"7": -4}).items())


def test_keyed_read_prunes_buckets_across_writers_with_different_bucket_counts(folder):
    KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], buckets=20).upsert(
        create_df(KEY_VALUE_SCHEMA, [(str(n), n) for n in range(200)])
    )
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], buckets=3)
    table.upsert(create_df(KEY_VALUE_SCHEMA, [("7", -7)]))
    matched_df = table.read(matching=create_df("key string", [("7",)]))
    assert (len(table.read().inputFiles()), len(matched_df.inputFiles())) == (21, 2)
    assert_same_rows(matched_df, [("7", -7)])


def test_keep_best_returns_only_changed_rows(folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.keep_best(
        create_df(KEY_VALUE_SCHEMA, [("a", 5), ("a", 3), ("b", 3), ("c", 3)]),
        "min",
        "value",
        0,
    )
    assert_same_rows(
        table.keep_best(
            create_df(KEY_VALUE_SCHEMA, [("a", 4), ("b", 3), ("c", 2)]),
            "min",
            "value",
            1,
        ),
        [("c", 2)],
    )
    assert_same_rows(table.read(), [("a", 3), ("b", 3), ("c", 2)])


def test_replace_days_overwrites_only_target_partitions(folder):
    schema = "day date, value int"
    days = [date(2025, 3, n) for n in (1, 2, 3)]
    table = DailyTable(folder, schema)
    table.replace_days(
        create_df(schema, [(day, value) for day in days for value in (1, 2)])
    )
    table.replace_days(create_df(schema, [(days[1], 9)]), days[1:])
    assert_same_rows(table.read(), [(days[0], 1), (days[0], 2), (days[1], 9)])


@pytest.mark.parametrize("count", [0, 1, 200])
def test_part_files_concatenate_into_single_sorted_file(
    spark, tmp_path, settings, count
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    # Synthetic strings covering every kind of character that JSON escapes.
    words = sorted(f'{n}"\\u001F\t\x1f\0é' for n in range(count))
    output_dir = Folder(spark, str(tmp_path))
    values_by_name = {"odd name=1%": words, "others": ["a", "b"]}
    file_set = FileSet.sort(
        {
            name: create_df("value string", zip(reversed(values)))
            for name, values in values_by_name.items()
        }
    )
    file_set.write(output_dir / "pieces")
    file_set.export(output_dir / "plain")
    for name, values in values_by_name.items():
        plain_text, json_text = (
            read_file_text(tmp_path / "pieces" / f"{name}.{extension}")
            for extension in ("txt", "json")
        )
        assert plain_text.split("\n")[:-1] == json.loads(json_text) == values
        assert (tmp_path / "plain" / f"{name}.txt").read_text() == "\n".join(values)
        assert (tmp_path / "plain" / f"{name}.json").read_text() == json.dumps(
            values, ensure_ascii=False
        )
        assert_same_rows(
            read_lines(output_dir / "pieces" / f"{name}.txt").union(
                read_lines(output_dir / "absent")
            ),
            zip(values),
        )
    assert (
        len(list((tmp_path / "plain").iterdir()))
        == len(list((tmp_path / "pieces").iterdir()))
        == 4
    )


def test_write_single_file_replaces_target_atomically(spark, tmp_path):
    path = tmp_path / "numbers"
    layout = TextFileLayout("<", "|", ">")
    path.write_text("old")
    path.chmod(0o640)
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "if(id = 8, raise_error('made-up fault'), string(id))"
    )
    with pytest.raises(SparkRuntimeException, match="made-up fault"):
        write_single_file(failing_df, Folder(spark, str(path)), layout)
    with path.open() as reader:
        write_single_file(
            spark.range(4, numPartitions=9).selectExpr("string(id)"),
            Folder(spark, str(path)),
            layout,
        )
        assert reader.read() == "old"
    assert (
        path.read_text(),
        path.stat().st_mode & 0o777,
        list(tmp_path.iterdir()),
    ) == ("<0|1|2|3>", 0o640, [path])


def test_releasing_steps_deletes_only_intermediate_files_created_in_scope(spark):
    retained_df = materialise_to_parquet(spark.range(3), "kept")
    initial_file_sizes = get_file_sizes(local(Folder.shared(spark).path))
    with releasing_steps(spark):
        assert run_concurrently(
            lambda: materialise_to_parquet(spark.range(5), "step").count()
        ) == [5]
    assert (
        get_file_sizes(local(Folder.shared(spark).path)) == initial_file_sizes
        and retained_df.count() == 3
    )
