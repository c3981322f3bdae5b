"""The list build job: a single entry point for all build variants."""

import json
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postsieve.functions.sql import is_in
from postsieve.operators import dns, lists
from postsieve.operators.harvest import Harvest
from postsieve.operators.ledger import LIST_KINDS, Ledger
from postsieve.plans.file_sets import SOURCE_MAP, FileSet
from postsieve.scale.stages import pin, pin_measured, run_concurrently
from postsieve.sources.feeds import Feeds, Parser
from postsieve.sources.fetches import read_with_suffixes
from postsieve.sources.local_files import with_file_folder, with_local_file
from postsieve.sources.releases import Release, strip_lines
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder, VersionedDirectory
from postsieve.storage.text_files import read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOptions:
    """Input and output options for a build."""

    only_src: str | None = None
    """Read only the feeds with this source, ignoring even the allow and grey lists. Always publishes."""
    skip_src: Sequence[str] = ()
    """Sources to exclude, regardless of type."""
    scrape: bool = True
    """If false, use only the first payload of each poll of a rotating site."""
    host_file: str | None = None
    """Path to a file of additional disposable hosts."""
    allow_file: str | None = None
    """Path to an allow list that replaces the remote one."""
    grey_file: str | None = None
    """Path to a grey list that replaces the remote one."""
    file_folder: str | None = None
    """Directory with the raw files of all file feeds, which replace the remote allow and grey lists."""
    parsers: Mapping[str, Parser] = field(default_factory=dict)
    """Parsers for additional feed types that report disposable hosts, keyed by type name."""
    keep_grey: bool = False
    """Strict mode: keep greylisted hosts on the list if a feed reports them."""
    add_grey: bool = False
    """Also publish a strict file set with all greylisted hosts added."""
    verify_mx: bool = False
    """Also publish a list of the hosts that can receive mail, if any host fails MX verification."""
    list_no_mx: bool = False
    """With ``verify_mx``, also write the listed, allowlisted and greylisted hosts that cannot receive mail."""
    source_map: bool = False
    """Also publish the source-to-host mapping."""
    quiet: bool = False
    """Skip the comparison with the previous release, and publish even if nothing changed."""
    debug: bool = False
    """Fail without publishing if a feed returns no results."""
    stem: str = "domains"
    """File name prefix for both the previous release and the new one."""
    previous: str | None = None
    """Directory of externally produced plain list and hash files to use as the previous release."""
    export_to: str | None = None
    """Directory to which each published file is also exported as a single file with a stable path."""


@dataclass(frozen=True)
class BuildResult:
    pool: DataFrame
    """All collected hosts with their ``named``, ``allowed``, ``grey`` and ``no_mx`` flags."""
    feed_report: DataFrame
    """One row per feed, showing whether it returned no results and why."""
    summary: DataFrame | None = None
    """A single row of counts from the diff against the previous release; None in quiet mode."""
    folder: Folder | None = None
    files: FileSet | None = None

    @property
    def published(self) -> bool:
        return self.folder is not None


class FeedWithoutResult(RuntimeError):
    """Raised in debug mode when a feed returns no hosts."""


def build_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: BuildOptions = BuildOptions(),
) -> BuildResult:
    """Build the lists from the raw payloads and publish them as the next version in ``out_dir``.

    Each version is published atomically and fully replaces the previous one. It includes the ``feed_report`` and
    a ``quarantine`` of unreadable payloads and missing files, which never fail a run. A warning is logged for each
    feed whose latest payload was not ``ok``. Unless overridden in the options, the previous release is the latest
    version in ``out_dir``, falling back to the latest in the ``published_lines`` table. Each version stores digests
    of its lists, so a run with no changes exits without reading the old lists or sorting the new ones.
    """
    tables = TableReader(spark, data_dir)
    releases = VersionedDirectory(Folder.for_job(spark, "lists", out_dir))
    draft, verdicts, last_release = run_concurrently(
        lambda: _Draft.of(_harvest_feeds(tables, options), options),
        lambda: (
            pin(dns.mx_verdicts(tables["dns_lookups"]).drop("servers"))
            if options.verify_mx
            else None
        ),
        lambda: (
            None if options.quiet else _load_last_release(tables, releases, options)
        ),
    )
    if options.debug and (empty_feeds := draft.feeds_without_result()):
        raise FeedWithoutResult("No result from " + ", ".join(empty_feeds))

    draft, changes, _ = run_concurrently(
        partial(draft.verified, verdicts),
        partial(draft.changes, last_release),
        draft.warn_of_feeds,
    )
    result = BuildResult(draft.pool, draft.ledger.feed_report())
    if last_release is not None:
        summary = draft.summary(changes)
        log.info("Compared with the last release: %s", summary)
        result = replace(result, summary=_counts_to_df(spark, summary))
        if not summary["changed"] and options.only_src is None:
            return result

    with releases.writing() as folder:
        files, _ = run_concurrently(
            lambda: draft.write_files(folder),
            lambda: draft.write_findings(folder, verdicts),
        )
    log.info(
        "Published %d hosts and %d hashes in %s",
        *map(draft.ledger.listed, LIST_KINDS),
        folder.path,
    )
    return replace(result, folder=folder, files=files)


@dataclass(frozen=True)
class _LastRelease:
    values: DataFrame
    digests: Mapping[str, str]
    """Digests stored with the release, keyed by list kind."""


@dataclass(frozen=True)
class _Draft:
    """A build that has not been published yet."""

    harvest: Harvest
    ledger: Ledger
    options: BuildOptions
    pool: DataFrame
    hosts_without_mx: int = 0

    @classmethod
    def of(cls, harvest: Harvest, options: BuildOptions) -> "_Draft":
        harvest = replace(harvest, store_stops=options.source_map)
        ledger = Ledger.of(harvest, options.keep_grey)
        return cls(
            harvest, ledger, options, ledger.pool().selectExpr("*", "false AS no_mx")
        )

    def verified(self, verdicts: DataFrame | None) -> "_Draft":
        """Flag listed hosts that cannot receive mail. Greylisted hosts added only by the strict set are not checked."""
        if verdicts is None:
            return self
        no_mx_expr = (
            f"{lists.is_listed(self.options.keep_grey)} AND NOT has_mx AS no_mx"
        )
        flagged = dns.with_mx_status(self.ledger.pool(), verdicts).selectExpr(
            "*", no_mx_expr
        )
        pool, metrics = pin_measured(flagged, no_mx="count_if(no_mx)")
        return replace(self, pool=pool, hosts_without_mx=metrics["no_mx"])

    def warn_of_feeds(self) -> None:
        for feed in (
            self.ledger.feed_report()
            .where("outcome != 'ok'")
            .select("src", "outcome")
            .collect()
        ):
            log.warning("Feed %s: %s", feed.src, feed.outcome)

    def feeds_without_result(self) -> list[str]:
        """Return the sources that yielded no hosts, among host feeds and feeds of unknown type."""
        is_override = self.harvest.feeds.overriding().condition
        empty_feeds = self.ledger.feed_report().where(
            f"failed = payloads AND NOT {is_override}"
        )
        return sorted(feed.src for feed in empty_feeds.select("src").collect())

    def changes(self, last_release: _LastRelease | None) -> Counter[tuple[str, str]]:
        """Count added and removed values per list kind, reading only the lists whose digests differ."""
        mismatched_kinds = [
            kind
            for kind in LIST_KINDS
            if last_release
            and self.ledger.digests[kind] != last_release.digests.get(kind)
        ]
        if not mismatched_kinds:
            return Counter()
        new_values = lists.host_list(self.ledger.rows, self.options.keep_grey).select(
            "kind", "value"
        )
        return lists.count_changes(
            *(
                df.where(is_in("kind", mismatched_kinds))
                for df in (last_release.values, new_values)
            )
        )

    def summary(self, changes: Counter[tuple[str, str]]) -> dict[str, int | bool]:
        kinds_by_name = dict(zip(("hosts", "hashes"), LIST_KINDS))
        sizes = {name: self.ledger.listed(kind) for name, kind in kinds_by_name.items()}
        change_counts = {
            f"{name}_{change}": changes[kind, change]
            for name, kind in kinds_by_name.items()
            for change in ("added", "removed")
        }
        return {
            **sizes,
            "no_mx": self.hosts_without_mx,
            **change_counts,
            "changed": any(change_counts.values()),
        }

    def write_files(self, folder: Folder) -> FileSet:
        stem = self.options.stem
        strict_lists = (
            self._lists(f"{stem}_strict", add_grey=True)
            if self.options.add_grey
            else {}
        )
        files = FileSet.sort(self._lists(stem, add_grey=False) | strict_lists)
        run_concurrently(lambda: files.write(folder), lambda: self._export(files))
        folder.mark(_digest_file_name(stem), json.dumps(self.ledger.digests))
        return files

    def write_findings(self, folder: Folder, verdicts: DataFrame | None) -> None:
        reports = {
            "feed_report": self.ledger.feed_report(),
            "quarantine": self.harvest.quarantine(),
        }
        if verdicts is not None and self.options.list_no_mx:
            reports["no_mx"] = self.pool.where("no_mx").select("host", "reason")
            reports["overrides_no_mx"] = dns.find_overrides_without_mx(
                self.pool, verdicts, self.options.keep_grey
            )
        run_concurrently(
            *(
                partial(df.write.parquet, (folder / name).path)
                for name, df in reports.items()
            )
        )

    def _lists(self, stem: str, add_grey: bool) -> dict[str, DataFrame]:
        filter_listed = partial(
            lists.host_list, keep_grey=self.options.keep_grey, add_grey=add_grey
        )
        outputs = {
            stem: filter_listed(self.pool).selectExpr("host AS value", "grey"),
            f"{stem}_sha1": filter_listed(self.ledger.hashes()).selectExpr(
                "sha1 AS value", "from_host", "from_hash_feed"
            ),
        }
        if self.hosts_without_mx:
            outputs[f"{stem}_mx"] = (
                filter_listed(self.pool).where("NOT no_mx").selectExpr("host AS value")
            )
        if self.options.source_map:
            claims = lists.source_claims(self.harvest)
            claims = lists.with_grey_claims(claims, self.pool) if add_grey else claims
            outputs[stem + SOURCE_MAP] = lists.source_map(claims)
        return outputs

    def _export(self, files: FileSet) -> None:
        if self.options.export_to is None:
            return
        export_dir = Folder(self.pool.sparkSession, self.options.export_to)
        mx_list_name = f"{self.options.stem}_mx"
        files.export(export_dir)
        if (
            mx_list_name not in files.sizes
            and (export_dir / f"{mx_list_name}.txt").exists()
        ):
            log.warning(
                "This build has no list %s, so its files in %s are from an earlier one.",
                mx_list_name,
                export_dir.path,
            )


def _harvest_feeds(tables: TableReader, options: BuildOptions) -> Harvest:
    def filter_by_source(feeds: Feeds) -> Feeds:
        return feeds.where(lambda feed: feed.src == options.only_src)

    only_sources = [] if options.only_src is None else [options.only_src]
    fetches, suffixes = read_with_suffixes(
        tables,
        filter_by_source if only_sources else None,
        apart=[*only_sources, *options.skip_src],
    )
    for feed_type, parser in options.parsers.items():
        fetches = replace(fetches, feeds=fetches.feeds.register(feed_type, parser))
    if options.file_folder is not None:
        fetches = with_file_folder(fetches, Folder(tables.spark, options.file_folder))
    local_files = {
        "file": options.host_file,
        "whitelist_file": options.allow_file,
        "greylist_file": options.grey_file,
    }
    for feed_type, path in local_files.items():
        if path is not None and options.only_src in (None, path):
            fetches = with_local_file(fetches, feed_type, Folder(tables.spark, path))
    skipped_feeds = fetches.feeds.where(lambda feed: feed.src in options.skip_src)
    return Harvest.of(fetches.without(skipped_feeds), suffixes, options.scrape)


def _load_last_release(
    tables: TableReader, releases: VersionedDirectory, options: BuildOptions
) -> _LastRelease:
    file_names = (f"{options.stem}.txt", f"{options.stem}_sha1.txt")
    digest_file = _digest_file_name(options.stem)
    digests = {}
    if options.previous is not None:
        hosts, hashes = (
            strip_lines(read_lines(Folder(tables.spark, options.previous) / name))
            for name in file_names
        )
    elif latest := releases.latest():
        # Read our own output verbatim. Hash lines may have trailing spaces; stripping them would report a change on every run.
        hosts, hashes = (read_lines(latest / name) for name in file_names)
        digests = (
            json.loads(latest.note(digest_file))
            if (latest / digest_file).exists()
            else {}
        )
    else:
        archived = Release.current(tables.or_empty("published_lines"))
        hosts, hashes = (archived.lines(name).select("line") for name in file_names)
    return _LastRelease(
        lists.union_list_values(hosts.toDF("host"), hashes.toDF("sha1")), digests
    )


def _digest_file_name(stem: str) -> str:
    return f"_{stem}.digests"


def _counts_to_df(spark: SparkSession, counts: Mapping[str, int | bool]) -> DataFrame:
    values = ", ".join(
        str(count) if isinstance(count, bool) else f"{count}L"
        for count in counts.values()
    )
    return spark.sql(f"VALUES ({values})").toDF(*counts)
