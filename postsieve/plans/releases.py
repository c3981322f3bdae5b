"""Jobs that load, archive and analyse published releases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from postsieve.functions.sql import exprs
from postsieve.functions.times import timestamp_literal
from postsieve.operators import lists, releases
from postsieve.operators.harvest import Harvest
from postsieve.plans.build import BuildOptions, build_lists
from postsieve.scale.stages import pin, run_concurrently
from postsieve.sources.feeds import Feeds
from postsieve.sources.releases import Release
from postsieve.sources.suffixes import SuffixRules
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.storage.tables import save_table


def release_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines of each file in the current release, splitting map lines into source and entry."""
    entries = Release.read(TableReader(spark, data_dir)).entries()
    return entries.groupBy("file_name", "line", "src", "entry").agg(
        *exprs("count(*) AS copies")
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the hosts and hashes that a new build would add to or remove from the current release."""
    tables = TableReader(spark, data_dir)
    harvest, release = run_concurrently(
        lambda: Harvest.read(tables, Feeds.known), lambda: Release.read(tables)
    )
    pool = pin(harvest.pool())
    new_values = lists.union_list_values(
        lists.host_list(pool), lists.build_hash_list(pool, harvest.feed_hashes())
    )
    return lists.compare(
        lists.union_list_values(release.listed(), release.hashes()), new_values
    ).where("change != 'kept'")


def release_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    released_at: datetime | None = None,
) -> DataFrame:
    """Build all release files and append them as the latest release to the ``published_lines`` table in ``out_dir``.

    Screening and triage read this table. Nothing is appended if the latest release has identical lines.
    ``released_at`` defaults to the latest payload timestamp, advanced if needed to follow the previous release.
    After an interrupted run, the next run first completes the partial release from that release's own files.
    All other releases are immutable.
    """
    out = Folder.for_job(spark, "archive", out_dir)
    archive = TableReader(spark, out.path)
    _recover_pending_releases(out)
    options = BuildOptions(add_grey=True, verify_mx=True, source_map=True, quiet=True)
    build_folder = build_lists(spark, data_dir, (out / "lists").path, options).folder
    new_lines = Release.from_folder(build_folder).raw_lines
    latest = Release.current(archive.or_empty("published_lines"))
    release_micros = latest.released_micros
    if new_lines.isEmpty():
        release_micros = None
    elif not (
        new_lines.exceptAll(latest.raw_lines).isEmpty()
        and latest.raw_lines.exceptAll(new_lines).isEmpty()
    ):
        release_micros = _resolve_release_time(
            TableReader(spark, data_dir), released_at, release_micros
        )
        (out / "begun").mark(str(release_micros), build_folder.name)
        _recover_pending_releases(out)
    return archive.or_empty("published_lines").where(
        f"released_at = {timestamp_literal(release_micros)}"
    )


def _recover_pending_releases(out: Folder) -> None:
    """Append the missing lines of each uncommitted release.

    A marker in ``begun`` points to the release's files; a marker in ``archived`` confirms all its lines were written.
    """
    archive = TableReader(out.spark, out.path)
    start_markers = out / "begun"
    commit_markers = out / "archived"
    for marker in sorted(set(start_markers.find("*")) - set(commit_markers.find("*"))):
        released_at = timestamp_literal(int(marker))
        lines = Release.from_folder(
            out / "lists" / start_markers.note(marker)
        ).raw_lines
        stored_lines = archive.or_empty("published_lines").where(
            f"released_at = {released_at}"
        )
        missing_lines = pin(
            lines.selectExpr(f"{released_at} AS released_at", "*").exceptAll(
                stored_lines
            )
        )
        missing_lines.write.mode("append").parquet(archive.path("published_lines"))
        commit_markers.mark(marker)


def _resolve_release_time(
    tables: TableReader, requested_time: datetime | None, previous_micros: int | None
) -> int:
    min_micros = 0 if previous_micros is None else previous_micros + 1
    if requested_time is None:
        (latest_payload_micros,) = (
            tables["payloads"].selectExpr("unix_micros(max(fetched_at))").first()
        )
        return max(latest_payload_micros or 0, min_micros)
    requested_micros = TimestampType().toInternal(requested_time)
    if requested_micros < min_micros:
        raise ValueError(
            f"The archive already has a release from {requested_time} or later."
        )
    return requested_micros


def release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inconsistencies between the files of the current release. A consistent release yields no rows."""
    return releases.audit(Release.read(TableReader(spark, data_dir)))


def domain_lookup_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the per-host lookup ``index``, sorted by host so that a point lookup reads a single row group."""
    tables = TableReader(spark, data_dir)
    index = releases.build_lookup_index(Release.read(tables), tables["published_lines"])
    return save_table(
        index.orderBy("host"), Folder.for_job(spark, "lookup", out_dir) / "index"
    )


def listing_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each host's listing intervals to ``history`` for point-in-time queries."""
    lines = TableReader(spark, data_dir)["published_lines"]
    intervals = releases.compute_listing_intervals(
        lines, releases.build_release_calendar(lines)
    )
    return save_table(intervals, Folder.for_job(spark, "history", out_dir) / "history")


def release_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list size at each release, with the additions and removals since the previous release."""
    lines = TableReader(spark, data_dir)["published_lines"]
    calendar = releases.build_release_calendar(lines)
    return releases.compute_churn(
        releases.compute_listing_intervals(lines, calendar), calendar
    )


def registrable_domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the list by registrable domain, with the count and depth of the listed hosts at or below each one."""
    tables = TableReader(spark, data_dir)
    release, suffixes = run_concurrently(
        lambda: Release.read(tables), lambda: SuffixRules.load(tables["suffix_rules"])
    )
    return releases.rollup_by_registrable_domain(release.listed(), suffixes)
