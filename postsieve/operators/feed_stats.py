"""Feed statistics: volumes, failures and cross-feed comparisons.

Rows can be heavily skewed towards one feed, so they are never windowed by feed. Windows either partition by
host, which has at most one row per feed, or run over one row per feed.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.hosts import has_empty_label, has_host_syntax
from postsieve.functions.sql import exprs, literal
from postsieve.operators.harvest import Harvest
from postsieve.operators.payloads import extract_hosts
from postsieve.scale.joins import union_all
from postsieve.scale.ordering import with_running_total
from postsieve.scale.overlaps import count_owner_combinations, count_intersections
from postsieve.sources.feeds import Feeds, page_parser
from postsieve.sources.fetches import Fetches


def build_inventory(
    feed_table: DataFrame, feeds: Feeds, payloads: DataFrame
) -> DataFrame:
    """Return one row per feed with its run order, parser, role and fetched volume."""
    volumes = (
        payloads.selectExpr(
            "feed_id",
            "poll_id",
            "payload_id",
            "fetched_at",
            "octet_length(body) AS bytes",
        )
        .distinct()
        .groupBy("feed_id")
        .agg(
            *exprs(
                "count(DISTINCT poll_id) AS polls",
                "count(*) AS payloads",
                "sum(bytes) AS bytes",
                "max(fetched_at) AS last_fetched_at",
            )
        )
    )
    known = feeds.known()
    return feed_table.join(volumes, "feed_id", "left").selectExpr(
        "feed_id",
        "src",
        "row_number() OVER (ORDER BY feed_id) AS run_order",
        f"{known.choose(lambda feed: literal(feeds.types[feed.feed_type].parser_name), 'string(NULL)')} AS parser",
        f"{known.choose(lambda feed: literal(feeds.types[feed.feed_type].role), 'string(NULL)')} AS role",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("polls", "payloads", "bytes")
        ),
        "last_fetched_at",
    )


def count_fetch_outcomes(fetches: Fetches) -> DataFrame:
    """Count payloads by feed and fetch outcome.

    This is a feed health check, so host validation is more lenient than in a build: any suffix is
    accepted, and HTML entities are always decoded.
    """
    feeds = fetches.feeds
    websocket_feeds = feeds.of_type("ws")
    skipped_feeds = feeds.of_type(
        "file", "whitelist", "whitelist_file", "greylist_file"
    )
    checked_types = ("list", "greylist", "json", "html", "sha1")
    checked_feeds = feeds.of_type(*checked_types)
    parsed_feeds = feeds.of_type(*checked_types, "ws")
    lenient_fetches = replace(
        fetches,
        feeds=parsed_feeds.register("html", partial(page_parser, always_decode=True)),
    )
    payloads = extract_hosts(
        lenient_fetches,
        lambda host: f"({has_host_syntax(host)} AND NOT {has_empty_label(host)})",
    )
    outcome_expr = f"""CASE
        WHEN {skipped_feeds.condition} THEN 'skipped'
        WHEN {websocket_feeds.condition} THEN if(status = 'ok', 'ok', 'no_response')
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN bytes = 0 THEN 'empty'
        WHEN NOT {checked_feeds.condition} THEN 'unknown_type'
        WHEN status != 'empty' AND NOT usable THEN 'unparsable' END"""
    entry_count_expr = (
        f"if({feeds.with_role('hashes').condition}, size(hashes), size(hosts))"
    )
    return (
        payloads.where(feeds.condition)
        .selectExpr(
            "feed_id",
            "payload_id",
            "fetched_at",
            f"{outcome_expr} AS settled",
            f"{entry_count_expr} AS finds",
        )
        .distinct()
        .groupBy(
            "feed_id",
            F.expr("coalesce(settled, if(finds > 0, 'ok', 'no_hosts')) AS reason"),
        )
        .agg(
            *exprs(
                "count(*) AS payloads",
                "sum(if(settled IS NULL, finds, 0)) AS finds",
                "max(fetched_at) AS last_at",
            )
        )
    )


def count_found_and_added(feed_table: DataFrame, harvest: Harvest) -> DataFrame:
    """Count each host feed's occurrences, distinct hosts and the hosts it was first in run order to add."""
    feed_hosts = harvest.feed_hosts().selectExpr(
        "feed_id",
        "sightings",
        "feed_id = min(feed_id) OVER (PARTITION BY host) AS first",
    )
    zero_counts = feed_table.where(harvest.feeds.naming_hosts().condition).selectExpr(
        "feed_id", "0L AS sightings"
    )
    return (
        union_all(feed_hosts, zero_counts)
        .groupBy("feed_id")
        .agg(
            *exprs(
                "sum(sightings) AS found",
                "count(first) AS hosts",
                "count_if(first) AS added",
            )
        )
        .selectExpr("*", "sum(added) OVER (ORDER BY feed_id) AS pool_size")
    )


def compute_provenance(harvest: Harvest) -> DataFrame:
    """Return each host's first payload in run order, with a summary of the feeds that reported it."""
    managed_feeds = harvest.feeds.where(lambda feed: feed.is_external is False)
    return (
        harvest.sightings(once=False)
        .groupBy("host", "feed_id")
        .agg(
            *exprs(
                "min(struct(round_no, payload_id)) AS turn",
                "min(via = 'fallback') AS fallback_only",
            )
        )
        .groupBy("host")
        .agg(
            *exprs(
                "min(feed_id) AS first_feed_id",
                "min_by(turn.round_no, feed_id) AS first_round",
                "min_by(turn.payload_id, feed_id) AS first_payload_id",
                "count(*) AS feeds",
                f"max({managed_feeds.condition}) AS managed",
                "min(fallback_only) AS fallback_only",
            )
        )
    )


def compute_overlap(harvest: Harvest) -> DataFrame:
    """Compute exact intersection and difference sizes and Jaccard similarity for feed pairs that share a host."""
    combinations = count_owner_combinations(harvest.feed_sets(), "feed_id", "host")
    feed_size_expr = "max(if(a = b, shared, NULL))"
    return (
        count_intersections(combinations)
        .selectExpr(
            "a AS feed_a",
            "b AS feed_b",
            "shared",
            f"{feed_size_expr} OVER (PARTITION BY a) - shared AS only_a",
            f"{feed_size_expr} OVER (PARTITION BY b) - shared AS only_b",
        )
        .where("feed_a < feed_b")
        .selectExpr("*", "shared / (shared + only_a + only_b) AS jaccard")
    )


def build_scorecard(harvest: Harvest, mx_verdicts: DataFrame) -> DataFrame:
    """Count each feed's hosts that are overridden, cannot receive mail, or are unique to that feed."""
    host_flags = (
        union_all(harvest.overrides(), mx_verdicts.select("host", "valid"))
        .groupBy("host")
        .agg(
            *exprs(
                "max(allowed) AS is_allowed",
                "max(grey) AS is_grey",
                "max(valid) AS valid",
            )
        )
    )
    return (
        harvest.feed_sets()
        .selectExpr("*", "count(*) OVER (PARTITION BY host) = 1 AS sole")
        .join(host_flags, "host", "left")
        .groupBy("feed_id")
        .agg(
            *exprs(
                "count(*) AS hosts",
                "count_if(is_allowed) AS allowed",
                "count_if(is_grey) AS grey",
                "count_if(valid IS NOT TRUE) AS no_mx",
                "count_if(sole) AS only_here",
                "count_if(sole AND valid AND (is_allowed OR is_grey) IS NOT TRUE) AS useful",
            )
        )
        .selectExpr(
            "*", "allowed / hosts AS allowed_share", "no_mx / hosts AS no_mx_share"
        )
    )


def compute_lead_times(harvest: Harvest) -> DataFrame:
    """Compute exact quantiles of each feed's lag behind the first feed to report each shared host."""
    lag_histogram = (
        harvest.sightings(once=False)
        .groupBy("feed_id", "host")
        .agg(F.expr("unix_micros(min(fetched_at)) AS seen"))
        .selectExpr(
            "feed_id",
            "seen - min(seen) OVER (PARTITION BY host) AS lag",
            "count(*) OVER (PARTITION BY host) AS feeds",
        )
        .where("feeds > 1")
        .groupBy("feed_id", F.expr("lag DIV 1000000 AS lag_s"))
        .agg(*exprs("count(*) AS hosts", "count_if(lag = 0) AS firsts"))
    )

    def build_quantile_expr(decile: int) -> str:
        return f"min(if((total_before + hosts) * 10 >= group_total * {decile}, lag_s, NULL))"

    return (
        with_running_total(lag_histogram, ["feed_id"], ["lag_s"], "hosts")
        .groupBy("feed_id")
        .agg(
            *exprs(
                "sum(hosts) AS shared_hosts",
                "sum(firsts) AS first_hosts",
                f"{build_quantile_expr(5)} AS median_lag_s",
                f"{build_quantile_expr(9)} AS p90_lag_s",
            )
        )
    )


def find_outages(payloads: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find consecutive polls in which a feed returned no hosts. ``payloads`` is the output of ``extract_hosts``.

    Uses gaps-and-islands grouping: an outage's failed polls and its recovery poll share a count of prior successes.
    """
    polls = payloads.groupBy("feed_id", "poll_id").agg(
        *exprs("min(fetched_at) AS polled_at", "max(size(hosts) > 0) AS good")
    )
    return (
        with_running_total(polls, ["feed_id"], ["polled_at", "poll_id"], "int(good)")
        .groupBy("feed_id", "total_before")
        .agg(
            *exprs(
                "min_by(poll_id, struct(polled_at, poll_id)) AS first_poll_id",
                "min(polled_at) AS started_at",
                "count_if(NOT good) AS polls",
                "max(if(good, polled_at, NULL)) AS recovered_at",
            )
        )
        .where(f"polls >= {min_polls}")
        .drop("total_before")
    )
