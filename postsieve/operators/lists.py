"""Build the published lists from the pool of collected hosts."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.hosts import host_sha1
from postsieve.functions.sql import exprs, literal, value_counts
from postsieve.operators.harvest import Harvest
from postsieve.scale.joins import union_all

GREY_SOURCE = "greylist"
# Per-hash aggregates that merge the flags of hashed hosts and of hash feed entries (marked ``fed``).
HASH_FLAG_AGGREGATES = (
    "max(named) AS from_host",
    "max(fed) AS from_hash_feed",
    "max(named OR fed) AS named",
    "max(allowed) AS allowed",
    "max(grey) AS grey",
)


def is_listed(keep_grey: bool) -> str:
    """Return the SQL predicate on the pool's flags that selects hosts for the standard list."""
    return (
        "(named AND NOT allowed)"
        if keep_grey
        else "(named AND NOT allowed AND NOT grey)"
    )


def host_list(
    pool: DataFrame, keep_grey: bool = False, add_grey: bool = False
) -> DataFrame:
    """Return reported hosts that are neither allowlisted nor greylisted. Overrides do not apply to subdomains.

    ``keep_grey`` retains greylisted hosts that a feed reports. ``add_grey`` adds all greylisted hosts after
    filtering, including those that are also allowlisted.
    """
    return pool.where(
        f"{is_listed(keep_grey)} OR grey" if add_grey else is_listed(keep_grey)
    )


def build_hash_list(
    pool: DataFrame,
    feed_hashes: DataFrame,
    keep_grey: bool = False,
    add_grey: bool = False,
) -> DataFrame:
    """Combine hashes from reported hosts and hash feeds, applying the same overrides as ``host_list``."""
    host_rows = pool.selectExpr(
        f"{host_sha1('host')} AS sha1", "named", "allowed", "grey", "false AS fed"
    )
    feed_rows = feed_hashes.selectExpr(
        "sha1", "false AS named", "false AS allowed", "false AS grey", "true AS fed"
    )
    hashes = (
        host_rows.union(feed_rows)
        .groupBy("sha1")
        .agg(*exprs(*HASH_FLAG_AGGREGATES))
        .where("sha1 IS NOT NULL")
    )
    return host_list(hashes, keep_grey, add_grey).select(
        "sha1", "from_host", "from_hash_feed"
    )


def source_claims(harvest: Harvest) -> DataFrame:
    """Return one row per ``src`` and reported ``host``, ignoring overrides.

    ``copies`` is the maximum occurrence count in any one payload. When scraping is enabled, hosts from
    rotating sites are deduplicated within each payload.
    """
    feeds = harvest.feeds.naming_hosts()
    dedup_condition = feeds.scraped().condition if harvest.scrape else "false"
    host_counts = (
        feeds.with_src(harvest.counted(feeds, once=False))
        .selectExpr(
            "src", f"if({dedup_condition}, array_distinct(hosts), hosts) AS hosts"
        )
        .selectExpr("src", f"inline_outer({value_counts('hosts')}) AS (host, copies)")
        .where("host IS NOT NULL")
    )
    if harvest.in_parts:
        parts = feeds.with_src(
            harvest.payloads.where(f"part_no IS NOT NULL AND {feeds.condition}")
        )
        mentions = parts.selectExpr("payload_id", "src", "explode(hosts) AS host")
        host_counts = host_counts.union(
            mentions.groupBy(mentions.columns).count().drop("payload_id")
        )
    return host_counts.groupBy("src", "host").agg(F.expr("max(copies) AS copies"))


def with_grey_claims(claims: DataFrame, pool: DataFrame) -> DataFrame:
    """Return the source claims for the strict list, which treats the greylist as a separate source."""
    grey_claims = pool.where("grey").selectExpr(
        f"{literal(GREY_SOURCE)} AS src", "host", "1L AS copies"
    )
    return claims.where(f"src != {literal(GREY_SOURCE)}").union(grey_claims)


def source_map(claims: DataFrame) -> DataFrame:
    """Explode claims into source map rows, one per ``copy``, with the host as ``value``."""
    return claims.selectExpr(
        "src", "host AS value", "copies", "explode(sequence(1L, copies)) AS copy"
    )


def set_digest(value: str, condition: str) -> str:
    """Return a SQL aggregate for an order-independent set digest: the count and two sums of hashed values.

    Rows matching ``condition`` must have distinct values.
    """
    hash_sums = (
        f"sum(if({condition}, CAST(xxhash64({seed}, {value}) AS decimal(20)), NULL))"
        for seed in (1, 2)
    )
    return f"concat_ws(':', count_if({condition}), {', '.join(hash_sums)})"


def compare(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per ``kind`` and ``value`` in either input, with its ``change``: added, removed or kept."""
    combined = union_all(
        old.selectExpr("*", "false AS new"), new.selectExpr("*", "true AS new")
    )
    change_expr = "CASE WHEN min(new) THEN 'added' WHEN max(new) THEN 'kept' ELSE 'removed' END AS change"
    return combined.groupBy("kind", "value").agg(F.expr(change_expr))


def union_list_values(hosts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Union a host list and a hash list into a single input for ``compare``."""
    return hosts.selectExpr("'host' AS kind", "host AS value").union(
        hashes.selectExpr("'hash'", "sha1")
    )


def count_changes(old: DataFrame, new: DataFrame) -> Counter[tuple[str, str]]:
    """Count the added, removed and kept values of each kind between ``old`` and ``new``."""
    counts = compare(old, new).groupBy("kind", "change").count().collect()
    return Counter({(kind, change): count for kind, change, count in counts})
