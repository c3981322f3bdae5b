"""Poll feeds and write their responses to the landing tables."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from postsieve.live.clients import Response
from postsieve.operators.payloads import extract_valid_hosts
from postsieve.operators.scrape import POLL_KEY, mark_stops
from postsieve.scale.joins import union_all
from postsieve.scale.stages import pin
from postsieve.sources.feeds import Feed, Feeds
from postsieve.sources.fetches import Fetches
from postsieve.sources.suffixes import Suffixes
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder

FeedFetcher = Callable[[Feed], Response]


@dataclass(frozen=True)
class Pacing:
    pause_s: float = 8
    """Delay in seconds between fetches from a rotating site."""
    max_fetches: int | None = None
    """Maximum number of fetches from a rotating site per poll; 1 disables scraping."""


def poll_feeds(
    feeds: Feeds,
    suffixes: Suffixes,
    client: FeedFetcher,
    landing: TableReader,
    config: Pacing = Pacing(),
) -> int:
    """Fetch every feed, append to the ``payloads`` and ``socket_frames`` tables, and return the poll ID.

    All feeds are fetched in parallel. Rotating sites are refetched until they meet the stop condition,
    which is the same one a build applies.
    """
    if feeds.roster is not None:
        raise ValueError(
            "Each feed is fetched by a task of its own, so poll a catalogue of this size in parts."
        )
    poll_id = time.time_ns() // 1000
    pending_feeds, round_results = feeds, []
    for round_no in count(1):
        fetched = pin(
            _fetch_round(landing.spark, pending_feeds, client, poll_id, round_no)
        )
        payloads = fetched.drop("messages")
        frames = fetched.selectExpr(
            "payload_id",
            "fetched_at AS received_at",
            "posexplode(messages) AS (seq, body)",
        )
        # Write frames first so that a streaming reader never sees a socket payload without its frames.
        frames.write.mode("append").parquet(landing.path("socket_frames"))
        payloads.write.mode("append").parquet(landing.path("payloads"))

        pending_feeds = pending_feeds.scraped()
        fetches = Fetches.of(
            pending_feeds, payloads.where(pending_feeds.condition), frames
        )
        parsed = extract_valid_hosts(fetches, suffixes)
        round_results.append(
            pin(parsed.select(*POLL_KEY, "round_no", "payload_id", "hosts"))
        )
        open_feed_ids = (
            mark_stops(union_all(*round_results))
            .where("stop_reason = 'open'")
            .select("feed_id")
            .distinct()
        )
        pending_feeds = pending_feeds.with_ids(
            row.feed_id for row in open_feed_ids.collect()
        )
        if not pending_feeds or round_no == config.max_fetches:
            return poll_id
        time.sleep(config.pause_s)


def _fetch_round(
    spark: SparkSession, feeds: Feeds, client: FeedFetcher, poll_id: int, round_no: int
) -> DataFrame:
    remote_feeds = feeds.where(lambda feed: not feed.is_file).members

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (
                    remote_feeds[i].feed_id,
                    *client(remote_feeds[i]),
                    pd.Timestamp.now("UTC"),
                )
                for i in batch["id"]
            ]
            yield pd.DataFrame(
                rows, columns=["feed_id", *Response._fields, "fetched_at"]
            )

    schema = "feed_id bigint, http_status int, body binary, messages array<string>, fetched_at timestamp"
    responses = spark.range(
        len(remote_feeds), numPartitions=max(1, len(remote_feeds))
    ).mapInPandas(fetch_partition, schema)
    file_payloads = (
        _read_file_body(Folder(spark, feed.src)).selectExpr(
            f"{feed.feed_id}L AS feed_id", "body", "now() AS fetched_at"
        )
        for feed in feeds
        if feed.is_file
    )
    return union_all(responses, *file_payloads).selectExpr(
        f"shiftrightunsigned(xxhash64({poll_id}L, feed_id, {round_no}), 1) AS payload_id",
        f"{poll_id}L AS poll_id",
        "feed_id",
        f"{round_no} AS round_no",
        "fetched_at",
        "http_status",
        "body",
        "messages",
    )


def _read_file_body(file: Folder) -> DataFrame:
    """Return a single row with the file's bytes as ``body``, which is null if the file does not exist."""
    if not file.exists():
        return file.spark.sql("SELECT binary(NULL) AS body")
    contents = file.spark.read.format("binaryFile").load(file.path)
    if len(contents.inputFiles()) != 1:
        raise ValueError(
            f"{file.path} must be a single file whose name starts with neither '.' nor '_'."
        )
    return contents.selectExpr("coalesce(first(content), X'') AS body")
