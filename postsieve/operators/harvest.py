"""Everything that a set of payloads says, from a single pass over their bodies."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from postsieve.functions.sql import exprs, literal, is_in, value_counts
from postsieve.operators.large_files import extract_hosts_from_parts
from postsieve.operators.payloads import quarantine, extract_valid_hosts
from postsieve.operators.scrape import POLL_KEY, mark_stops
from postsieve.scale.joins import union_all
from postsieve.scale.ordering import top_n_per_group
from postsieve.scale.repeats import deduplicate_by_key
from postsieve.scale.stages import run_concurrently, materialise_to_parquet
from postsieve.sources.feeds import Feed, Feeds
from postsieve.sources.fetches import Fetches, FeedSelector, read_with_suffixes
from postsieve.sources.suffixes import Suffixes
from postsieve.sources.tables import TableReader

OUTCOMES = "unknown_feed unknown_type missing undecodable empty bad_pattern unusable no_result fallback ok".split()
_COUNTED_COLUMNS = [
    "feed_id",
    "poll_id",
    "round_no",
    "payload_id",
    "fetched_at",
    "via",
    "outcome",
    "hosts",
]


@dataclass(frozen=True)
class Harvest:
    """The result of ``valid_hosts`` as a table partitioned by the ``kind`` of feed, and the views that jobs take of it.

    Each view reads only its own partitions and columns.
    """

    feeds: Feeds
    payloads: DataFrame
    scrape: bool = True
    """If false, only the first payload of each poll of a rotating site counts."""
    in_parts: bool = False
    """Whether some payloads have a row for each ``part_no``. Views then have to be taken with ``once=False``."""
    store_stops: bool = False
    """For jobs that take several views: decide once where polls stop, and store that."""

    @classmethod
    def of(cls, fetches: Fetches, suffixes: Suffixes, scrape: bool = True) -> "Harvest":
        parsed = extract_valid_hosts(fetches, suffixes)
        if fetches.parts is None:
            return cls.store(fetches.feeds, parsed, scrape)
        parsed = union_all(
            parsed, extract_hosts_from_parts(fetches.feeds, fetches.parts, suffixes)
        )
        return replace(cls.store(fetches.feeds, parsed, scrape), in_parts=True)

    @classmethod
    def store(cls, feeds: Feeds, parsed: DataFrame, scrape: bool = True) -> "Harvest":
        """Each payload also gets its ``outcome``, the first of the ``OUTCOMES`` that fits it."""
        outcome = f"""CASE
            WHEN status != 'ok' THEN status
            WHEN {feeds.of_type("html").where(lambda feed: None in feed.chain).condition} THEN 'bad_pattern'
            WHEN NOT usable THEN 'unusable'
            WHEN {feeds.with_role("hashes").condition} THEN if(size(hashes) > 0, 'ok', 'no_result')
            WHEN size(hosts) = 0 THEN 'no_result'
            WHEN via = 'fallback' THEN via
            ELSE 'ok' END"""
        kind = feeds.choose(
            lambda feed: literal(_classify_feed(feeds, feed)), "'unknown'"
        )
        rows = parsed.selectExpr(
            "* EXCEPT (http_status, bytes)", f"{outcome} AS outcome", f"{kind} AS kind"
        )
        return cls(feeds, materialise_to_parquet(rows, "harvest", "kind"), scrape)

    @classmethod
    def read(cls, tables: TableReader, pick: FeedSelector | None = None) -> "Harvest":
        return cls.of(*read_with_suffixes(tables, pick))

    @cached_property
    def scraped(self) -> DataFrame:
        """The payloads of rotating sites, marked with where their polls stop."""
        marked = mark_stops(self._payloads_of(self.feeds.scraped()))
        return materialise_to_parquet(marked, "stops") if self.store_stops else marked

    def counted(self, feeds: Feeds, once: bool = True) -> DataFrame:
        """The payloads of these feeds that count: all but those after their poll's stop.

        A caller that only forms sets can leave repeated rows in with ``once=False``, which saves looking for them.
        """
        scraped = feeds.scraped()
        plain = self._payloads_of(
            feeds.where(lambda feed: _classify_feed(feeds, feed) != "scraped")
        )
        plain, polled = run_concurrently(
            lambda: deduplicate_by_key(plain, "payload_id") if once else plain,
            lambda: self._up_to_stops(scraped) if scraped else None,
        )
        return plain if polled is None else plain.union(polled.select(_COUNTED_COLUMNS))

    def sightings(self, once: bool = True) -> DataFrame:
        """One row per occurrence of a ``host`` in a counted payload of a feed that names throwaway hosts."""
        counted = self.counted(self.feeds.naming_hosts(), once)
        return counted.selectExpr("* EXCEPT (hosts)", "explode(hosts) AS host")

    def feed_sets(self) -> DataFrame:
        """The distinct pairs of ``feed_id`` and ``host``."""
        return self.sightings(once=False).select("feed_id", "host").distinct()

    def feed_hosts(self) -> DataFrame:
        """Which feed named which host, how often, and when first and last."""
        seen = exprs(
            "count(*) AS sightings",
            "min(fetched_at) AS first_seen",
            "max(fetched_at) AS last_seen",
        )
        return self.sightings().groupBy("feed_id", "host").agg(*seen)

    def mentions(self, once: bool = False) -> DataFrame:
        """One row per occurrence of a ``host`` in any counted payload, flagged by what its feed means by it.

        A plain host in the text of a hash feed counts as allowed.
        """
        counted = self.counted(self.feeds.known(), once)
        return counted.selectExpr(
            *POLL_KEY, "explode(hosts) AS host", "fetched_at", *self.meanings()
        )

    def meanings(self) -> list[str]:
        """SQL for the flags ``named``, ``allowed`` and ``grey`` that a row's feed gives its hosts."""
        roles = {"named": ["hosts"], "allowed": ["allow", "hashes"], "grey": ["grey"]}
        return [
            f"{self.feeds.with_role(*roles[flag]).condition} AS {flag}"
            for flag in roles
        ]

    def pool(self) -> DataFrame:
        """One row per ``host``: is it ``named`` as throwaway, is it ``allowed``, is it ``grey``?"""
        flags = exprs(
            "max(named) AS named", "max(allowed) AS allowed", "max(grey) AS grey"
        )
        return self.mentions().groupBy("host").agg(*flags)

    def overrides(self) -> DataFrame:
        """The hosts that are ``allowed`` or ``grey``."""
        return Harvest(self.feeds.overriding(), self.payloads).pool().drop("named")

    def feed_hashes(self) -> DataFrame:
        """One row per ``sha1`` line of the hash feeds."""
        return self.payloads.where("kind = 'other'").selectExpr(
            *POLL_KEY, "explode(hashes) AS sha1"
        )

    def payload_hosts(self) -> DataFrame:
        """The distinct hosts of each payload, counted or not, with their ``occurrences`` in it."""
        once = deduplicate_by_key(
            self.payloads.select("payload_id", "feed_id", "via", "hosts"), "payload_id"
        )
        counted = once.selectExpr(
            "*", f"inline({value_counts('hosts')}) AS (host, occurrences)"
        )
        return counted.select("payload_id", "host", "feed_id", "via", "occurrences")

    def payloads_without_hosts(self) -> DataFrame:
        return (
            self.payloads.where("size(hosts) = 0")
            .select("payload_id", "feed_id", "status", "usable")
            .distinct()
        )

    def quarantine(self) -> DataFrame:
        return quarantine(self.payloads)

    def _up_to_stops(self, scraped: Feeds) -> DataFrame:
        if self.scrape:
            return self.scraped.where(f"used AND {scraped.condition}")
        return top_n_per_group(
            self._payloads_of(scraped), POLL_KEY, "round_no, payload_id", 1
        )

    def _payloads_of(self, feeds: Feeds) -> DataFrame:
        kinds = is_in("kind", sorted({_classify_feed(feeds, feed) for feed in feeds}))
        return self.payloads.where(f"{kinds} AND {feeds.condition}").selectExpr(
            *_COUNTED_COLUMNS
        )


def _classify_feed(feeds: Feeds, feed: Feed) -> str:
    if feed.feed_type not in feeds.types or feeds.types[feed.feed_type].role != "hosts":
        return "other"
    return "scraped" if feed.scrape else "plain"
