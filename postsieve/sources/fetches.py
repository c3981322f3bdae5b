"""Readers for the fetched payloads of selected feeds."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from postsieve.functions.sql import exprs
from postsieve.scale.joins import union_all
from postsieve.scale.stages import pin, ensure_parallelism, run_concurrently
from postsieve.sources.feeds import Feeds
from postsieve.sources.suffixes import Suffixes, SuffixRules
from postsieve.sources.tables import TableReader

SOCKET_MESSAGES = 3

FeedSelector = Callable[[Feeds], Feeds]


@dataclass(frozen=True)
class Fetches:
    """Feeds and their payloads. The body of a WebSocket payload consists of its first messages."""

    feeds: Feeds
    payloads: DataFrame
    parts: DataFrame | None = None
    """Additional payloads too large for one row, split on line boundaries into chunks numbered by ``part_no``."""

    @classmethod
    def of(
        cls, feeds: Feeds, payloads_df: DataFrame, frames_df: DataFrame | None
    ) -> "Fetches":
        """Prepare a payload scan. ``frames_df`` is only required if there are WebSocket feeds."""
        socket_feeds = feeds.of_type("ws")
        if socket_feeds:
            socket_payloads_df = pin(
                _with_opening_messages(
                    payloads_df.where(socket_feeds.condition), frames_df
                )
            )
            payloads_df = payloads_df.where(
                f"NOT {socket_feeds.condition}"
            ).unionByName(socket_payloads_df)
        return cls(feeds, ensure_parallelism(payloads_df))

    @classmethod
    def read(
        cls,
        tables: TableReader,
        selector: FeedSelector | None = None,
        apart: Iterable[str] = (),
    ) -> "Fetches":
        """Read the fetches of the selected feeds. Without a selector, payloads of unknown feeds are included."""
        feeds = Feeds.load(tables["feeds"], apart)
        payloads_df = tables["payloads"]
        if selector is not None:
            feeds = selector(feeds)
            payloads_df = payloads_df.where(feeds.condition)
        return cls.of(
            feeds, payloads_df, tables["socket_frames"] if feeds.of_type("ws") else None
        )

    def without(self, excluded: Feeds) -> "Fetches":
        ids = {feed.feed_id for feed in excluded}
        remaining = self.feeds.where(lambda feed: feed.feed_id not in ids)
        predicate = f"NOT {excluded.condition}"
        return (
            Fetches(
                remaining,
                self.payloads.where(predicate),
                self.parts and self.parts.where(predicate),
            )
            if ids
            else self
        )


def read_with_suffixes(
    tables: TableReader, selector: FeedSelector | None = None, apart: Iterable[str] = ()
) -> tuple[Fetches, Suffixes]:
    """Concurrently load the fetches and suffix rules needed to extract hosts from payloads."""
    fetches, suffixes = run_concurrently(
        lambda: Fetches.read(tables, selector, apart),
        lambda: SuffixRules.load(tables["suffix_rules"]),
    )
    return fetches, suffixes


def _with_opening_messages(payloads_df: DataFrame, frames_df: DataFrame) -> DataFrame:
    """Return one row per payload, with its first messages joined by LF as the body, or null if any is missing."""
    headers_df = payloads_df.drop("body").selectExpr(
        "payload_id", "struct(*) AS header"
    )
    # Headers have a null seq, so they rank first. Spark drops the later frames before the single shuffle.
    rank_expr = "dense_rank() OVER (PARTITION BY payload_id ORDER BY seq) AS rank"
    messages_expr = "sort_array(collect_set(struct(seq, body)) FILTER (WHERE body IS NOT NULL)).body AS messages"
    body_expr = rf"if(size(messages) = {SOCKET_MESSAGES}, binary(array_join(messages, '\n')), NULL) AS body"
    return (
        union_all(headers_df, frames_df.select("payload_id", "seq", "body"))
        .selectExpr("*", rank_expr)
        .where(f"rank <= {SOCKET_MESSAGES + 1}")
        .groupBy("payload_id")
        .agg(*exprs("max(header) AS header", messages_expr))
        .where("header IS NOT NULL")
        .selectExpr("header.*", body_expr)
    )
