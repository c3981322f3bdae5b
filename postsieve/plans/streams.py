"""Streaming jobs run as backfills over the stored data. Reuse ``out_dir`` to resume a job.

To process new files continuously, pass the same job to ``streaming.runner.start``.
"""

from pyspark.sql import DataFrame, SparkSession

from postsieve.sources.releases import ReleaseWatcher
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.streaming.catalogue import UpsertCatalogue
from postsieve.streaming.dns import TrackMxVerdicts
from postsieve.streaming.feeds import AnnounceNewHosts, DecideScrapeStops
from postsieve.streaming.reports import TriageReports
from postsieve.streaming.runner import backfill
from postsieve.streaming.signups import CountSignupsHourly, DetectBursts, ScreenSignups


def stream_signup_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``signup_screen`` as a stream. Each verdict also records the release it was based on."""
    tables = TableReader(spark, data_dir)
    return backfill(
        ScreenSignups(
            Folder.for_job(spark, "screening", out_dir), ReleaseWatcher(tables)
        ),
        tables,
    )


def stream_signup_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain verdict counts per UTC hour, to surface spikes in disposable-email sign-ups early."""
    tables = TableReader(spark, data_dir)
    return backfill(
        CountSignupsHourly(
            Folder.for_job(spark, "hourly", out_dir), ReleaseWatcher(tables)
        ),
        tables,
    )


def stream_signup_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect likely bots: five or more disposable-email sign-ups from one client without a long gap."""
    tables = TableReader(spark, data_dir)
    return backfill(
        DetectBursts(Folder.for_job(spark, "bursts", out_dir), ReleaseWatcher(tables)),
        tables,
    )


def stream_scrape_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the scrape stop rule as a stream, tracking which polls should keep fetching."""
    tables = TableReader(spark, data_dir)
    return backfill(
        DecideScrapeStops(Folder.for_job(spark, "scrape-stops", out_dir), tables),
        tables,
    )


def stream_first_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit the first occurrence of each unpublished host, as an early warning between releases."""
    tables = TableReader(spark, data_dir)
    return backfill(
        AnnounceNewHosts(Folder.for_job(spark, "first-seen", out_dir), tables), tables
    )


def stream_mx_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``mx_verdicts`` as a stream, also recording when each domain was last checked."""
    return backfill(
        TrackMxVerdicts(Folder.for_job(spark, "mx-verdicts", out_dir)),
        TableReader(spark, data_dir),
    )


def stream_catalogue_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``catalogue_upsert`` as a stream. The result does not depend on the order in which edits arrive."""
    tables = TableReader(spark, data_dir)
    return backfill(
        UpsertCatalogue(
            Folder.for_job(spark, "catalogue", out_dir), tables.or_empty("services")
        ),
        tables,
    )


def stream_report_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``report_triage`` as a stream. Reports link to their domain's first report, to be resolved together."""
    tables = TableReader(spark, data_dir)
    return backfill(
        TriageReports(Folder.for_job(spark, "triage", out_dir), tables), tables
    )
