"""Streaming jobs that process feed payloads as they are fetched."""

from pyspark.sql import DataFrame

from postsieve.operators.harvest import Harvest
from postsieve.operators.payloads import extract_valid_hosts
from postsieve.scale.joins import lookup, prune_history
from postsieve.scale.stages import run_concurrently
from postsieve.sources.feeds import Feeds
from postsieve.sources.fetches import Fetches
from postsieve.sources.releases import ReleaseWatcher
from postsieve.sources.suffixes import SuffixRules
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.storage.tables import KeyedTable
from postsieve.streaming.polls import (
    DECISION_SCHEMA,
    POLL_EVENT_SCHEMA,
    decide_polls,
    extract_poll_events,
)
from postsieve.streaming.runner import StreamJob
from postsieve.streaming.state import EarliestRowState, KeyedState


class _PayloadJob(StreamJob):
    source = "payloads"

    def __init__(self, folder: Folder, tables: TableReader):
        self.folder = folder
        self.tables = tables
        self.feeds, self.suffixes = run_concurrently(
            lambda: Feeds.load(tables["feeds"]),
            lambda: SuffixRules.load(tables["suffix_rules"]),
        )

    def result(self) -> DataFrame:
        return self.state.table.read()

    def _fetches(self, feeds: Feeds, batch_df: DataFrame) -> Fetches:
        websocket_feeds = feeds.of_type("ws")
        if not websocket_feeds:
            return Fetches.of(feeds, batch_df, None)
        frames_df = prune_history(
            self.tables["socket_frames"],
            batch_df.where(websocket_feeds.condition),
            "payload_id",
        )
        return Fetches.of(feeds, batch_df, frames_df)


class DecideScrapeStops(_PayloadJob):
    """Maintains the stop decision for each poll of a rotating site. A late payload may change an earlier decision.

    Each payload is parsed once, and a batch reads and writes state only for the polls it contains.
    """

    def __init__(self, folder: Folder, tables: TableReader):
        super().__init__(folder, tables)
        decisions_table = KeyedTable(
            folder / "decisions", DECISION_SCHEMA, ["poll_id", "feed_id"]
        )
        self.state = KeyedState(
            folder / "polls", POLL_EVENT_SCHEMA, decide_polls, decisions_table
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scraped_feeds = self.feeds.scraped()
        self.state.offer(
            extract_poll_events(
                extract_valid_hosts(
                    self._fetches(
                        scraped_feeds, batch_df.where(scraped_feeds.condition)
                    ),
                    self.suffixes,
                )
            )
        )


class AnnounceNewHosts(_PayloadJob):
    """Tracks the first occurrence of each host that is not in the current release.

    All payloads are included regardless of their poll's stop decision, and no allowlist or greylist is applied.
    """

    def __init__(self, folder: Folder, tables: TableReader):
        super().__init__(folder, tables)
        self.newest_release = ReleaseWatcher(tables)
        first_seen_schema = (
            "host string, first_seen timestamp, payload_id bigint, feed_id bigint"
        )
        self.state = EarliestRowState(
            folder / "new_hosts", first_seen_schema, "host", "first_seen, payload_id"
        )
        quarantine_schema = "payload_id bigint, feed_id bigint, fetched_at timestamp, status string, body binary"
        self.quarantine = KeyedTable(
            folder / "quarantine", quarantine_schema, ["payload_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        harvest, listed_hosts = run_concurrently(
            lambda: Harvest.of(self._fetches(self.feeds, batch_df), self.suffixes),
            lambda: self.newest_release().listed_side,
        )
        occurrences_df = harvest.payloads.where(
            self.feeds.naming_hosts().condition
        ).selectExpr(
            "explode(hosts) AS host",
            "fetched_at AS first_seen",
            "payload_id",
            "feed_id",
        )
        unlisted_df = lookup(occurrences_df, listed_hosts, "host", "left_anti")
        run_concurrently(
            lambda: self.state.offer(unlisted_df),
            lambda: self.quarantine.upsert(harvest.quarantine(), batch_id),
        )
