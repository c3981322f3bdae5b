"""The feed catalogue: which sources exist, how each is parsed and how its hosts are classified.

The catalogue is treated as configuration. It is compiled into ``feed_id`` predicates that are pushed down to the
Parquet scan, so payloads are routed to their parser without a join and unselected feeds are never read.
If the catalogue is too large for that, only its distinct settings are compiled and the predicates become joins.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, fields, replace
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postsieve.functions import parsers, patterns
from postsieve.functions.markup import decode_entities
from postsieve.functions.patterns import Pattern, checked_pattern
from postsieve.functions.sql import EMPTY_STRING_ARRAY, let, literal, is_in
from postsieve.scale.joins import lookup
from postsieve.scale.stages import pin, materialise_to_parquet

MAX_FEEDS = 10_000
MAX_DISTINCT_SETTINGS = 10_000
# HTML feeds without custom patterns are expected to list their hosts in a drop-down.
DEFAULT_PAGE_PATTERN = r"(?i)<option[^>]*>@?([a-z0-9.&#;+-]+)\s*(\(PW\))?</option>"

Parser = Callable[[str, "Feeds"], str]
"""Takes the text column and the feeds to parse, and returns a SQL expression for entries (see ``functions.parsers``)."""


@dataclass(frozen=True)
class Feed:
    """One row of the ``feeds`` table."""

    feed_id: int
    src: str
    feed_type: str
    is_external: bool | None = None
    scrape: bool | None = None
    encoding: str | None = None
    patterns: list[str | None] | None = None
    ignore_not_exists: bool | None = None

    @property
    def is_file(self) -> bool:
        return self.feed_type.endswith("file")

    @property
    def reading(self) -> str:
        """The settings that affect host extraction for this feed, serialised as JSON."""
        return json.dumps(
            [self.feed_type, bool(self.scrape), self.encoding, self.patterns or None]
        )

    @property
    def chain(self) -> list[Pattern | None]:
        return [
            checked_pattern(regex) for regex in self.patterns or [DEFAULT_PAGE_PATTERN]
        ]


@dataclass(frozen=True)
class FeedType:
    """Parser configuration for a feed type. The role is ``hosts``, ``hashes``, ``allow`` or ``grey``."""

    parser_name: str
    parser: Parser
    role: str = "hosts"
    fixed_charset: str | None = None


def text_parser(parse_entries: Callable[[str], str]) -> Parser:
    """Wrap a function that only needs the text column as a ``Parser``."""
    return lambda text, feeds: parse_entries(text)


def page_parser(text: str, feeds: "Feeds", always_decode: bool = False) -> str:
    """Apply each feed's pattern chain. HTML entities are decoded if the last pattern has multiple groups."""
    decode_feeds = feeds.where(
        lambda feed: always_decode
        or (feed.chain[-1] is not None and feed.chain[-1].groups > 1)
    )
    python_feeds = feeds.matched_in_python()
    fallback = "NULL"
    if python_feeds:
        # Spark evaluates a UDF for every row, even inside a conditional, so pass NULL for all other feeds.
        chains = python_feeds.choose(lambda feed: patterns.chain_literal(feed.chain))
        fallback = patterns.apply_chain_in_python(
            f"if({python_feeds.condition}, {text}, NULL)", chains
        )
    jvm_feeds = feeds.where(lambda feed: not patterns.needs_python(feed.chain))
    matches = jvm_feeds.choose(
        lambda feed: patterns.apply_chain(text, feed.chain), fallback
    )
    decoded = f"transform(page.finds, find -> if(page.decode, {decode_entities('find', feeds.ascii_only)}, find))"
    return let(
        "page",
        f"named_struct('finds', {matches}, 'decode', {decode_feeds.condition})",
        decoded,
    )


_LINE_PARSER = text_parser(parsers.line_entries)
BUILT_IN_TYPES: Mapping[str, FeedType] = MappingProxyType(
    {
        "list": FeedType("lines", _LINE_PARSER),
        "file": FeedType("lines", _LINE_PARSER),
        "whitelist": FeedType("lines", _LINE_PARSER, role="allow"),
        "whitelist_file": FeedType("lines", _LINE_PARSER, role="allow"),
        "greylist": FeedType("lines", _LINE_PARSER, role="grey"),
        "greylist_file": FeedType("lines", _LINE_PARSER, role="grey"),
        "json": FeedType("json", text_parser(parsers.json_entries)),
        "html": FeedType("html", page_parser),
        "sha1": FeedType(
            "sha1",
            lambda text, feeds: EMPTY_STRING_ARRAY,
            role="hashes",
            fixed_charset="ascii",
        ),
        "ws": FeedType(
            "ws", text_parser(parsers.socket_entries), fixed_charset="utf-8"
        ),
        "custom": FeedType(
            "custom", text_parser(parsers.address_entries), fixed_charset="utf-8"
        ),
    }
)


class UnknownFeedTypeError(LookupError):
    """Raised when no parser is registered for a feed type."""


@dataclass(frozen=True)
class Feeds:
    """A selection of feeds in run order, with the feed types registered for a job."""

    members: tuple[Feed, ...]
    types: Mapping[str, FeedType] = field(default_factory=lambda: BUILT_IN_TYPES)
    ascii_only: bool = False
    """Tells parsers that the job only needs hosts, so entries that cannot decode to ASCII may be ignored."""
    roster: str | None = None
    """View of ``listed_id``, ``listed_src``, ``leader_id``; set if each member represents all feeds with its settings."""
    key: str = "feed_id"
    """The column that identifies a row's feed."""

    @classmethod
    def load(cls, feeds: DataFrame, apart: Iterable[str] = ()) -> "Feeds":
        """Load the full catalogue. To select feeds by source, list those sources in ``apart`` to keep them separate."""
        rows = feeds.take(MAX_FEEDS + 1)
        if len(rows) <= MAX_FEEDS:
            return cls(_to_sorted_feeds(rows))
        columns = [column.name for column in fields(Feed)]
        settings_expr = f"to_json(struct(if({is_in('src', apart)}, src, NULL), {', '.join(columns[2:])})) AS settings"
        settings_df = feeds.selectExpr("*", settings_expr)
        leaders_df = pin(
            settings_df.groupBy("settings").agg(
                F.min_by(F.struct(*columns), "feed_id").alias("leader")
            )
        )
        rows = leaders_df.select("leader.*").take(MAX_DISTINCT_SETTINGS + 1)
        if len(rows) > MAX_DISTINCT_SETTINGS:
            raise ValueError(
                f"The feeds have over {MAX_DISTINCT_SETTINGS:,} distinct settings, too many for one plan."
            )
        view = f"postsieve_feeds_{uuid.uuid4().hex}"
        mapping_df = lookup(settings_df, leaders_df, "settings").select(
            "feed_id", "src", "leader.feed_id"
        )
        materialise_to_parquet(
            mapping_df.toDF("listed_id", "listed_src", "leader_id"), "feeds"
        ).createTempView(view)
        return cls(_to_sorted_feeds(rows), roster=view)

    def __iter__(self) -> Iterator[Feed]:
        return iter(self.members)

    def __len__(self) -> int:
        return len(self.members)

    def register(self, feed_type: str, parser: Parser, role: str = "hosts") -> "Feeds":
        """Return a copy with this feed type registered. The original and the built-in types are not modified."""
        return replace(
            self, types={**self.types, feed_type: FeedType(feed_type, parser, role)}
        )

    def parser_for(self, feed_type: str) -> Parser:
        if feed_type not in self.types:
            raise UnknownFeedTypeError(
                f"No parser is registered for the feed type {feed_type!r}."
            )
        return self.types[feed_type].parser

    def charset_of(self, feed: Feed) -> str:
        return self.types[feed.feed_type].fixed_charset or (
            "utf-8" if feed.encoding is None else feed.encoding
        )

    def where(self, predicate: Callable[[Feed], object]) -> "Feeds":
        return replace(self, members=tuple(filter(predicate, self.members)))

    def with_ids(self, feed_ids: Iterable[int]) -> "Feeds":
        selected_ids = set(feed_ids)
        return self.where(lambda feed: feed.feed_id in selected_ids)

    def of_type(self, *feed_types: str) -> "Feeds":
        return self.where(lambda feed: feed.feed_type in feed_types)

    def known(self) -> "Feeds":
        """Return the feeds whose type has a registered parser."""
        return self.of_type(*self.types)

    def parsed_as(self, parser_name: str) -> "Feeds":
        return self.of_type(
            *(
                name
                for name, feed_type in self.types.items()
                if feed_type.parser_name == parser_name
            )
        )

    def with_role(self, *roles: str) -> "Feeds":
        return self.of_type(
            *(name for name, feed_type in self.types.items() if feed_type.role in roles)
        )

    def naming_hosts(self) -> "Feeds":
        """Return the feeds that list disposable-email hosts."""
        return self.with_role("hosts")

    def scraped(self) -> "Feeds":
        """Return the feeds that rotate their hosts and are polled repeatedly."""
        return self.naming_hosts().where(lambda feed: feed.scrape)

    def overriding(self) -> "Feeds":
        """Return the feeds whose hosts are excluded from the blocklist."""
        return self.with_role("allow", "grey", "hashes")

    def matched_in_python(self) -> "Feeds":
        """Return the HTML feeds with a pattern that cannot run on the JVM."""
        return self.of_type("html").where(
            lambda feed: patterns.needs_python(feed.chain)
        )

    @property
    def condition(self) -> str:
        """A SQL predicate matching the rows that belong to these feeds."""
        return self._among([feed.feed_id for feed in self])

    def with_src(self, df: DataFrame) -> DataFrame:
        """Add the ``src`` of each row's feed."""
        if self.roster is None:
            return df.selectExpr(
                "*",
                f"{self.choose(lambda feed: literal(feed.src), 'string(NULL)')} AS src",
            )
        return lookup(df, self.table(df.sparkSession), "feed_id")

    def has_src(self, src: str) -> str:
        """Build a SQL predicate that checks whether a value is the source of one of these feeds."""
        predicate = is_in(src, (feed.src for feed in self))
        return self._or_led_by(
            [feed.feed_id for feed in self], predicate, src, "listed_src"
        )

    def resolved(self, df: DataFrame) -> tuple["Feeds", DataFrame]:
        """Return feeds with join-free predicates, usable in any expression, and the DataFrame they apply to."""
        if self.roster is None:
            return self, df
        mapping_df = df.sparkSession.table(self.roster).selectExpr(
            "listed_id AS feed_id", "leader_id"
        )
        mapped_df = lookup(df, mapping_df, "feed_id").selectExpr(
            *df.columns, "coalesce(leader_id, feed_id) AS led_by"
        )
        return replace(self, roster=None, key="led_by"), mapped_df

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the ``feed_id`` and ``src`` of each of these feeds as a DataFrame."""
        schema = pa.schema({"feed_id": pa.int64(), "src": pa.string()})
        members_df = spark.createDataFrame(
            pa.Table.from_pylist([vars(feed) for feed in self], schema)
        )
        if self.roster is None:
            return members_df
        mapping_df = spark.table(self.roster).where(
            is_in("leader_id", (feed.feed_id for feed in self))
        )
        return members_df.union(
            mapping_df.where("listed_id != leader_id").drop("leader_id")
        )

    def choose(
        self, value_fn: Callable[[Feed], str | None], otherwise: str = "NULL"
    ) -> str:
        """Build a SQL CASE expression that selects a value per feed, with one branch per distinct value."""
        ids_by_value = defaultdict(list)
        for feed in self:
            ids_by_value[value_fn(feed)].append(feed.feed_id)
        branches = [
            f"WHEN {self._among(ids)} THEN {value}"
            for value, ids in ids_by_value.items()
            if value
        ]
        return (
            f"CASE {' '.join(branches)} ELSE {otherwise} END" if branches else otherwise
        )

    def entries(self, text: str) -> str:
        """Build a SQL expression that routes each payload's text to its feed's parser."""
        known_feeds = self.known()
        exprs_by_type = {
            feed_type: self.parser_for(feed_type)(text, self.of_type(feed_type))
            for feed_type in {feed.feed_type for feed in known_feeds}
        }
        return known_feeds.choose(
            lambda feed: exprs_by_type[feed.feed_type], "CAST(NULL AS array<string>)"
        )

    def _among(self, ids: list[int]) -> str:
        return self._or_led_by(ids, is_in(self.key, ids), self.key, "listed_id")

    def _or_led_by(
        self, ids: list[int], predicate: str, value_expr: str, view_col: str
    ) -> str:
        if self.roster is None or not ids:
            return f"({predicate})"
        subquery = (
            f"SELECT {view_col} FROM {self.roster} WHERE {is_in('leader_id', ids)}"
        )
        # Comparing as a number keeps this an equi-join under NOT, instead of a null-aware nested loop join.
        return f"({predicate} OR abs(int({value_expr} IN ({subquery}))) = 1)"


def _to_sorted_feeds(rows: list[Row]) -> tuple[Feed, ...]:
    return tuple(
        sorted((Feed(**row.asDict()) for row in rows), key=lambda feed: feed.feed_id)
    )
