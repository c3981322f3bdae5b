"""Tests for streaming jobs with out-of-order data, duplicates, failures and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postsieve.operators.catalogue import services_to_entries, flatten_entries
from postsieve.operators.scrape import mark_stops, get_poll_decisions
from postsieve.sources.releases import Release, ReleaseWatcher
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.storage.tables import KeyedTable
from postsieve.streaming.catalogue import UpsertCatalogue, StoredCatalogue
from postsieve.streaming.dns import TrackMxVerdicts
from postsieve.streaming.feeds import AnnounceNewHosts, DecideScrapeStops
from postsieve.streaming.polls import (
    DECISION_SCHEMA,
    POLL_EVENT_SCHEMA,
    decide_polls,
    extract_poll_events,
)
from postsieve.streaming.reports import TriageReports
from postsieve.streaming.runner import read_file_stream, backfill, start
from postsieve.streaming.signups import CountSignupsHourly, DetectBursts, ScreenSignups
from postsieve.streaming.state import STATE_STORE_CONF, EarliestRowState, KeyedState
from tests.support import awkward
from tests.support.model import Model
from tests.support.rows import (
    create_arrow_table,
    assert_same_rows,
    at,
    get_file_sizes,
    create_df,
    local,
    collect_tuples,
    write_tables,
)


def make_signup_job_factory(job_cls):
    return lambda folder, tables: job_cls(folder, ReleaseWatcher(tables))


# Job name -> (job factory, function that returns the expected rows from the reference model).
JOBS = {
    "bursts": (
        make_signup_job_factory(DetectBursts),
        lambda model: model.sql("signup_bursts"),
    ),
    "new hosts": (AnnounceNewHosts, Model.stream_first_seen),
    "scrape stops": (DecideScrapeStops, Model.stream_scrape_stop),
    "mail verdicts": (
        lambda folder, tables: TrackMxVerdicts(folder),
        lambda model: model.sql("dated_mail_verdicts"),
    ),
    "hourly counts": (
        make_signup_job_factory(CountSignupsHourly),
        lambda model: model.sql("hourly_counts"),
    ),
    "reports": (TriageReports, lambda model: model.sql("report_threads")),
    "catalogue": (
        lambda folder, tables: UpsertCatalogue(folder, tables["services"]),
        Model.catalogue_upsert,
    ),
    "screening": (
        make_signup_job_factory(ScreenSignups),
        lambda model: model.sql("dated_signup_verdicts"),
    ),
}
INCREMENTAL_CASES = [
    *((name, "folder") for name in JOBS),
    ("screening", "single file"),
    ("scrape stops", "single file"),
]


def ingest_batch(job, input_dir, rows):
    """Write the rows, if any, to a new input file and run the job until all available input is processed."""
    input_dir.mkdir(exist_ok=True)
    if rows:
        pq.write_table(
            create_arrow_table(job.source, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
    start(
        job, read_file_stream(job.folder.spark, job.source, str(input_dir))
    ).awaitTermination()


def inject_failure_after_writes(job):
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.apply = apply_then_fail
    return job


@pytest.fixture(scope="module")
def battered(spark, data_folder, tmp_path_factory):
    """Run each job on two overlapping batches of out-of-order rows, failing the second once and replaying it."""
    tables = TableReader(spark, data_folder("awkward"))

    def run_with_failure_and_replay(name, root):
        create_job = partial(JOBS[name][0], Folder(spark, str(root / "job")), tables)
        job = create_job()
        rows = random.Random(5).sample(
            awkward.TABLES[job.source], len(awkward.TABLES[job.source])
        )
        ingest_batch(job, root / "inbox", rows[: len(rows) // 2])
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            ingest_batch(
                inject_failure_after_writes(create_job()),
                root / "inbox",
                rows[len(rows) // 3 :],
            )
        ingest_batch(create_job(), root / "inbox", [])
        return job

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                run_with_failure_and_replay, name, tmp_path_factory.mktemp("stream")
            )
            for name in JOBS
        }


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory):
    """Backfill each job three times into one folder as its source grows, recording actual and expected rows per run."""

    def run_incremental_backfills(name, layout, root):
        def create_job():
            return JOBS[name][0](
                Folder(spark, str(root / "job")), TableReader(spark, full_data_dir)
            )

        full_data_dir = write_tables(root / "whole", **awkward.TABLES)
        source = create_job().source
        table_path = root / "growing" / f"{source}.parquet"
        rows = awkward.TABLES[source]
        (table_path if layout == "folder" else table_path.parent).mkdir(parents=True)
        chunks, runs = [rows[n::4] for n in range(4)], []
        for prev_num_chunks, num_chunks in pairwise([0, 1, 2, 4]):
            cumulative_rows = [row for chunk in chunks[:num_chunks] for row in chunk]
            if layout == "folder":
                for n in range(prev_num_chunks, num_chunks):
                    pq.write_table(
                        create_arrow_table(source, chunks[n]),
                        table_path / f"{n}.parquet",
                    )
            else:
                pq.write_table(create_arrow_table(source, cumulative_rows), table_path)
            model = Model(
                write_tables(
                    root / f"after-{num_chunks}",
                    **awkward.TABLES | {source: cumulative_rows},
                )
            )
            runs.append(
                (
                    collect_tuples(
                        backfill(
                            create_job(), TableReader(spark, str(table_path.parent))
                        )
                    ),
                    list(JOBS[name][1](model)),
                )
            )
        return runs

    with ThreadPoolExecutor(5) as pool:
        return {
            case: pool.submit(
                run_incremental_backfills, *case, tmp_path_factory.mktemp("grown")
            )
            for case in INCREMENTAL_CASES
        }


def test_invalid_rows_are_quarantined_exactly_once(battered, data_folder):
    unreadable_payloads = [
        (p.payload_id, p.status)
        for p in Model(data_folder("awkward")).payloads
        if p.text is None
    ]
    assert_same_rows(
        battered["new hosts"].result().quarantine.read().select("payload_id", "status"),
        unreadable_payloads,
    )
    assert_same_rows(
        battered["catalogue"].result().rejected().select("edit_id"), [(4,), (8,)]
    )


def listing(*hosts):
    return Release(
        create_df(
            "file_name string, line string", [("domains.txt", host) for host in hosts]
        )
    )


def make_signups(*minutes):
    return [(n, 1, None, at(minutes=n), at(), "u@a.test", "client") for n in minutes]


def update_state_and_get_metrics(state, query, df) -> dict:
    """Send rows to a running stateful query and return the state store metrics for the resulting batches."""
    processed_ids = {
        progress["batchId"]
        for progress in query.recentProgress
        if progress["numInputRows"]
    }
    state.offer(df)
    query.processAllAvailable()
    new_batches = [
        batch
        for batch in query.recentProgress
        if batch["numInputRows"] and batch["batchId"] not in processed_ids
    ]
    state_operators = [batch["stateOperators"][0] for batch in new_batches]
    return {
        "keys": state_operators[-1]["numRowsTotal"],
        "updated": sum(op["numRowsUpdated"] for op in state_operators),
        "read": sum(
            op["customMetrics"]["rocksdbTotalBytesRead"] for op in state_operators
        ),
        "scanned": sum(
            op["customMetrics"]["rocksdbTotalBytesReadThroughIterator"]
            for op in state_operators
        ),
    }


def test_each_batch_is_screened_against_latest_release(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", published_lines=[(at(0), "domains.txt", "other.test")]
    )
    job = ScreenSignups(
        Folder(spark, str(tmp_path / "job")),
        ReleaseWatcher(TableReader(spark, data_dir)),
    )
    ingest_batch(job, tmp_path / "inbox", make_signups(1))
    write_tables(tmp_path / "data", published_lines=[(at(7), "domains.txt", "a.test")])
    ingest_batch(job, tmp_path / "inbox", make_signups(1, 2))
    verdicts_df = job.result().select("signup_id", "verdict", "released_at")
    assert_same_rows(verdicts_df, [(1, "unlisted", at(0)), (2, "throwaway", at(7))])


def test_batches_respect_byte_limit_without_dropping_rows(spark, tmp_path):
    for n in range(6):
        create_df("signups", make_signups(n)).write.parquet(
            str(tmp_path / "signups.parquet"), "append"
        )
    max_file_bytes = max(
        file.stat().st_size for file in tmp_path.glob("signups.parquet/part-*")
    )
    job = ScreenSignups(Folder(spark, str(tmp_path / "job")), listing)
    row_counts = []
    job.apply = lambda batch_df, batch_id: row_counts.append(batch_df.count())
    backfill(job, TableReader(spark, str(tmp_path)), batch_bytes=2 * max_file_bytes)
    assert row_counts == [2, 2, 2]


def test_many_same_day_batches_write_each_verdict_exactly_once(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": 1})
    release = listing("a.test")
    input_dir = tmp_path / "inbox"
    file_sizes = []
    job = ScreenSignups(Folder(spark, str(tmp_path / "job")), lambda: release)
    input_dir.mkdir()
    for batch_ids in (range(10), range(10, 100)):
        for batch_id in batch_ids:
            # Each batch also duplicates one sign-up from the previous batch, plus the very first sign-up.
            signup_ids = [0, *range(1000 * batch_id, 1000 * batch_id + 1001)]
            rows = [
                (n, n % 50, None, at(seconds=n / 2), at(), f"u@h{n % 700}.test")
                for n in signup_ids
            ]
            pq.write_table(
                create_arrow_table("signups", rows), input_dir / f"{batch_id}.parquet"
            )
        start(
            job, read_file_stream(spark, "signups", str(input_dir), batch_bytes=1)
        ).awaitTermination()
        file_sizes.append(get_file_sizes(tmp_path / "job" / "verdicts"))
    assert (
        file_sizes[0].items() < file_sizes[1].items()
        and len(list(tmp_path.glob("job/verdicts/*"))) == 100
    )
    assert sum(get_file_sizes(tmp_path / "job").values()) <= 3 * sum(
        file_sizes[1].values()
    )
    assert sorted(
        pq.read_table(tmp_path / "job" / "verdicts")["signup_id"].to_pylist()
    ) == list(range(100_001))


def test_state_reads_per_batch_do_not_grow_with_state_size(spark, tmp_path):
    def make_hosts_df(start_id, end_id, step, seen):
        return spark.range(start_id, end_id, step).selectExpr(
            "format_string('h%07d.test', id) AS host", f"{seen} AS seen"
        )

    state = EarliestRowState(
        Folder(spark, str(tmp_path)), "host string, seen int", "host", "seen"
    )
    batch_metrics = []
    query = state.start(processingTime="0 seconds")
    try:
        for start_id, end_id, earlier_seen in ((0, 10_000, 3), (10_000, 200_000, 4)):
            update_state_and_get_metrics(
                state, query, make_hosts_df(start_id, end_id, 1, seen=5)
            )
            size_before = state.table.folder.size()
            metrics = update_state_and_get_metrics(
                state, query, make_hosts_df(0, end_id, end_id // 1000, earlier_seen)
            )
            batch_metrics.append(
                metrics | {"written": state.table.folder.size() - size_before}
            )
    finally:
        query.stop()
    small, large = batch_metrics
    assert (small["keys"], large["keys"], large["updated"], large["scanned"]) == (
        10_000,
        200_000,
        1000,
        0,
    )
    assert (
        0 < large["read"] <= small["read"]
        and large["written"] <= 1.2 * small["written"]
    )
    assert_same_rows(
        state.table.read().groupBy("seen").count(), [(3, 1000), (4, 950), (5, 198_050)]
    )
    assert not any(spark.conf.get(config_key, None) for config_key in STATE_STORE_CONF)


def test_updates_only_affected_polls_and_matches_batch_result_with_late_rounds(
    spark, tmp_path
):
    rng = random.Random(1)
    schema = "feed_id bigint, poll_id bigint, round_no int, payload_id bigint, hosts array<string>"
    rows = [
        (
            n % 2,
            2**62 + n % 150,
            rng.randrange(12),
            n,
            rng.choices("abcde", k=rng.choice([0] + [1, 2] * 12)),
        )
        for n in range(2000)
    ]
    late_rows = [row for row in rows[:900] if row[1] < 2**62 + 10]
    on_time_rows = [row for row in rows if row not in late_rows]
    folder = Folder(spark, str(tmp_path))
    state = KeyedState(
        folder,
        POLL_EVENT_SCHEMA,
        decide_polls,
        KeyedTable(folder / "table", DECISION_SCHEMA, ["poll_id"]),
    )
    for batch in (on_time_rows[1000:], on_time_rows[:1200], late_rows):
        query = state.start(processingTime="0 seconds")
        try:
            metrics = update_state_and_get_metrics(
                state, query, extract_poll_events(create_df(schema, batch)).coalesce(1)
            )
        finally:
            query.stop()
    assert (metrics["keys"], metrics["updated"], metrics["scanned"]) == (150, 10, 0)
    expected = collect_tuples(get_poll_decisions(mark_stops(create_df(schema, rows))))
    assert {row[2] for row in expected} == {"no_hosts", "converged", "open"}
    assert_same_rows(state.table.read(), expected)


def test_state_reads_per_edit_batch_do_not_grow_with_catalogue_size(spark, tmp_path):
    def make_entries_df(start_id, end_id, step, host, batch_id):
        names_df = spark.range(start_id, end_id, step).selectExpr(
            "format_string('s%07d', id) AS service"
        )
        null_exprs = (
            "string(NULL) AS service_type",
            "string(NULL) AS signup_verification",
        )
        services_df = names_df.selectExpr(
            "*",
            f"array('{host}') AS hosts",
            "array('mx.test') AS mx_hosts",
            *null_exprs,
        )
        return (
            flatten_entries(services_to_entries(services_df))
            .selectExpr("*", f"{batch_id}L AS batch_id")
            .coalesce(1)
        )

    job = UpsertCatalogue(Folder(spark, str(tmp_path)))
    batch_metrics = []
    query = job.state.start(processingTime="0 seconds")
    try:
        for start_id, end_id, host in ((0, 2000, "b.test"), (2000, 40_000, "c.test")):
            update_state_and_get_metrics(
                job.state,
                query,
                make_entries_df(start_id, end_id, 1, "a.test", start_id),
            )
            batch_metrics.append(
                update_state_and_get_metrics(
                    job.state,
                    query,
                    make_entries_df(
                        start_id,
                        end_id,
                        (end_id - start_id) // 1000,
                        host,
                        start_id + 1,
                    ),
                )
            )
    finally:
        query.stop()
    small, large = batch_metrics
    assert (small["keys"], large["keys"], large["updated"], large["scanned"]) == (
        2000,
        40_000,
        1000,
        0,
    )
    assert 0 < large["read"] <= small["read"]
    host_counts_df = (
        job.result()
        .selectExpr("array_join(concat(hosts, mx_hosts), ' ') AS names")
        .groupBy("names")
        .count()
    )
    edited_counts = [(f"a.test {host} mx.test", 1000) for host in ("b.test", "c.test")]
    assert_same_rows(host_counts_df, [("a.test mx.test", 38_000), *edited_counts])


def test_catalogue_allows_reads_but_rejects_mixed_batch_and_streaming_writes(
    spark, battered, tmp_path
):
    streaming_job = battered["catalogue"].result()
    edits_df = create_df("service_edits", awkward.TABLES["service_edits"])
    assert_same_rows(
        StoredCatalogue(streaming_job.folder).result(),
        collect_tuples(streaming_job.result()),
    )
    with pytest.raises(ValueError, match="edited by a stream"):
        StoredCatalogue(streaming_job.folder).apply(edits_df)
    StoredCatalogue(Folder(spark, str(tmp_path))).apply(edits_df)
    with pytest.raises(ValueError, match="edited by batch runs"):
        UpsertCatalogue(Folder(spark, str(tmp_path)))


def test_processing_time_trigger_ingests_new_files_and_cleans_up_intermediate_files(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", feeds=[(1, "list", "list")], suffix_rules=[(1, "test")]
    )
    job = AnnounceNewHosts(
        Folder(spark, str(tmp_path / "job")), TableReader(spark, data_dir)
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    initial_file_sizes = get_file_sizes(local(Folder.shared(spark).path))
    running_job = start(
        job,
        read_file_stream(spark, "payloads", str(input_dir)),
        processingTime="200 milliseconds",
    )
    try:
        for day in (5, 2):
            create_df(
                "payloads", [(day, day, 1, 1, at(day), 200, b"a.test")]
            ).write.parquet(str(input_dir), "append")
            running_job.processAllAvailable()
            assert collect_tuples(job.result()) == [("a.test", at(day), day, 1)]
    finally:
        running_job.stop()
    assert not any(query.isActive for query in running_job.queries)
    assert get_file_sizes(local(Folder.shared(spark).path)) == initial_file_sizes


def test_late_signups_merge_bursts_and_below_threshold_sessions(spark, tmp_path):
    job = DetectBursts(Folder(spark, str(tmp_path)), partial(listing, "a.test"))
    on_time_signups = make_signups(
        -50, -40, -30, -20, *range(0, 100, 10), *range(110, 200, 10), *range(900, 905)
    )
    ingest_batch(job, tmp_path / "inbox", on_time_signups)
    assert job.result().count() == 3
    ingest_batch(job, tmp_path / "inbox", make_signups(-10, 100))
    bursts_df = job.result().select("started_at", "ended_at", "signups")
    assert_same_rows(
        bursts_df,
        [(at(minutes=-50), at(minutes=190), 25), (at(minutes=900), at(minutes=904), 5)],
    )


def test_mx_verdict_updates_on_new_a_record_and_ignores_stale_lookups(spark, tmp_path):
    job = TrackMxVerdicts(Folder(spark, str(tmp_path)))
    batches = [
        ([(1, "a.test", "MX", at(1), "ok", ["mx.test."])], "mx_unreachable"),
        ([(2, "MX.test.", "A", at(3), "ok", ["100.64.0.1"])], "mx_ok"),
        (
            [
                (3, "mx.test", "A", at(2), "timeout"),
                (4, "a.test", "MX", at(0), "timeout"),
            ],
            "mx_ok",
        ),
    ]
    for batch_id, (lookups, expected_reason) in enumerate(batches):
        job.apply(create_df("dns_lookups", lookups), batch_id)
        assert collect_tuples(job.result()) == [
            ("a.test", expected_reason, expected_reason == "mx_ok", at(1))
        ]
