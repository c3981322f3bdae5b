"""Jobs that process false-positive reports about listed domains."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import reports
from postsieve.operators.reports import Forge
from postsieve.scale.stages import run_concurrently
from postsieve.sources.feeds import Feeds
from postsieve.sources.releases import Release
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.storage.tables import save_table


def _load_release_and_feeds(tables: TableReader) -> list:
    return run_concurrently(
        lambda: Release.read(tables), lambda: Feeds.load(tables["feeds"])
    )


def _triage_reports(tables: TableReader) -> DataFrame:
    return reports.triage(
        reports.read_sections(tables["reports"]), *_load_release_and_feeds(tables)
    )


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain and the claimed source from each report."""
    return reports.read_sections(TableReader(spark, data_dir)["reports"])


def report_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the reports by the action available, and write the result to ``verdicts``.

    Maintainers can remove a domain only from a source that they control.
    """
    return save_table(
        _triage_reports(TableReader(spark, data_dir)),
        Folder.for_job(spark, "triage", out_dir) / "verdicts",
    )


def report_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_site: str = Forge.raw_site,
    web_site: str = Forge.web_site,
) -> DataFrame:
    """Write a draft reply for each report to the ``outbox`` table. Nothing is posted."""
    replies = reports.draft_replies(
        _triage_reports(TableReader(spark, data_dir)), Forge(raw_site, web_site)
    )
    return save_table(replies, Folder.for_job(spark, "replies", out_dir) / "outbox")


def report_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported domains that are currently listed, ranked by priority for maintainer review."""
    tables = TableReader(spark, data_dir)
    return reports.build_review_queue(
        tables["reports"], *_load_release_and_feeds(tables), tables["signups"]
    )
