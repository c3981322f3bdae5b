"""Streaming triage of false-positive reports."""

from pyspark.sql import DataFrame

from postsieve.operators.reports import extract_sections, triage
from postsieve.scale.joins import lookup
from postsieve.sources.feeds import Feeds
from postsieve.sources.releases import ReleaseWatcher
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.streaming.runner import StreamJob
from postsieve.streaming.state import BatchLog, EarliestRowState


class TriageReports(StreamJob):
    """Appends each report's verdict exactly once and tracks the earliest report for each domain.

    The two tables are joined at read time, so a late report that becomes a domain's earliest updates only one row,
    regardless of how many reports the domain has.
    """

    source = "reports"

    def __init__(self, folder: Folder, tables: TableReader):
        self.folder = folder
        self.newest_release = ReleaseWatcher(tables)
        self.feeds = Feeds.load(tables["feeds"])
        report_schema = "report_id bigint, opened_at timestamp, domain string"
        self.verdicts = BatchLog(
            folder / "verdicts", f"{report_schema}, verdict string"
        )
        self.state = EarliestRowState(
            folder / "first_reports", report_schema, "domain", "opened_at, report_id"
        )

    def admit(self, stream_df: DataFrame) -> DataFrame:
        return extract_sections(stream_df, "opened_at").dropDuplicates(["report_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        triaged_df = triage(batch_df, self.newest_release(), self.feeds)
        self.state.offer(
            self.verdicts.append(triaged_df.where("verdict != 'skipped'"), batch_id)
        )

    def result(self) -> DataFrame:
        first_reports_df = self.state.table.read().selectExpr(
            "domain", "report_id AS first_report_id"
        )
        joined_df = lookup(self.verdicts.read(), first_reports_df, "domain")
        return joined_df.select("report_id", "domain", "verdict", "first_report_id")
