"""Decode payload bytes into text, parse entries and extract valid hosts.

All steps run in the task that reads a payload, so bodies, the bulk of the data, are never shuffled.
Duplicate rows are therefore preserved: callers that need unique rows use ``deduplicate_by_key``.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.encodings import decode_in_jvm, decode_in_python
from postsieve.functions.hosts import (
    after_first_at,
    has_host_syntax,
    normalise,
    extract_hosts_from_text,
)
from postsieve.functions.parsers import extract_hash_lines
from postsieve.functions.patterns import register_python_patterns
from postsieve.functions.sql import EMPTY_STRING_ARRAY, exprs, literal
from postsieve.functions.text import split_lines
from postsieve.scale.repeats import deduplicate_by_key
from postsieve.scale.stages import materialise_to_parquet
from postsieve.sources.feeds import Feeds
from postsieve.sources.fetches import Fetches
from postsieve.sources.suffixes import Suffixes, SuffixRules

IS_UNREADABLE = "status NOT IN ('ok', 'empty')"


def decode(fetches: Fetches) -> DataFrame:
    """Decode payloads, adding ``text`` and ``status`` columns.

    The status is ``ok``, ``empty`` or the reason the text is null: ``unknown_feed``,
    ``unknown_type``, ``missing`` (a required file) or ``undecodable``.
    """
    feeds, payloads = fetches.feeds.resolved(fetches.payloads)
    known_feeds = feeds.known()
    required_files = known_feeds.where(
        lambda feed: feed.is_file and not feed.ignore_not_exists
    )
    status_expr = f"""CASE
        WHEN NOT {feeds.condition} THEN 'unknown_feed'
        WHEN NOT {known_feeds.condition} THEN 'unknown_type'
        WHEN text IS NULL THEN if(body IS NULL, 'missing', 'undecodable')
        WHEN text = '' THEN 'empty'
        ELSE 'ok' END"""
    is_missing_optional = F.expr(
        f"body IS NULL AND {known_feeds.condition} AND NOT {required_files.condition}"
    )
    text = F.when(is_missing_optional, "").otherwise(_decode_body(known_feeds))
    return payloads.withColumn("text", text).selectExpr(
        *fetches.payloads.columns, "text", f"{status_expr} AS status"
    )


def _decode_body(feeds: Feeds) -> Column:
    jvm_text = F.expr(
        feeds.choose(
            lambda feed: decode_in_jvm("body", feeds.charset_of(feed)), "string(NULL)"
        )
    )
    python_feeds = feeds.where(
        lambda feed: decode_in_jvm("body", feeds.charset_of(feed)) is None
    )
    if not python_feeds:
        return jvm_text
    charset_expr = python_feeds.choose(lambda feed: literal(feeds.charset_of(feed)))
    return F.coalesce(
        jvm_text,
        decode_in_python(f"if({python_feeds.condition}, body, NULL)", charset_expr),
    )


def parse(fetches: Fetches) -> DataFrame:
    """Decode payloads and add ``entries``, which is null if a payload is not ``ok`` or is unusable."""
    feeds, payloads = fetches.feeds.resolved(fetches.payloads)
    if feeds.matched_in_python():
        register_python_patterns(payloads.sparkSession)
    entries_expr = f"if(status = 'ok', {feeds.entries('text')}, NULL) AS entries"
    return decode(Fetches(feeds, payloads)).selectExpr(
        *fetches.payloads.columns, "text", "status", entries_expr
    )


def extract_hosts(fetches: Fetches, is_valid: Callable[[str], str]) -> DataFrame:
    """Extract each payload's hosts and hashes into arrays, preserving duplicates.

    ``hosts`` holds the normalised entries that pass ``is_valid``. If there are none, the text is searched
    instead and ``via`` is ``fallback``; the fallback is skipped when ``usable`` is false. ``hashes`` holds the
    lines of hash feeds. ``body`` is retained only for unreadable payloads.
    """
    valid_hosts_expr = _candidate_hosts_expr("via", is_valid)
    # Folding over both extraction methods puts host validation, with all its suffix rules, in the plan only once.
    first_match_expr = f"""aggregate(
        array('parser', 'fallback'),
        struct('parser' AS via, {EMPTY_STRING_ARRAY} AS hosts),
        (found, via) -> if(entries IS NULL OR size(found.hosts) > 0, found, struct(via AS via, {valid_hosts_expr} AS hosts)))"""
    return _parse_for_hosts(fetches, f"{first_match_expr} AS found").selectExpr(
        "* EXCEPT (found)", "found.*"
    )


def extract_valid_hosts(fetches: Fetches, suffixes: Suffixes) -> DataFrame:
    """Extract hosts as in ``extract_hosts``, with the validation required of listed, allowed and grey hosts."""
    if isinstance(suffixes, SuffixRules):
        return extract_hosts(fetches, suffixes.is_valid_host)
    # Table-backed rules cannot be evaluated inline, so join them to the candidates from both extraction methods.
    methods_expr = f"transform(array('parser', 'fallback'), via -> struct(via, {_candidate_hosts_expr('via', has_host_syntax)}))"
    parsed = materialise_to_parquet(
        _parse_for_hosts(fetches, f"if(entries IS NULL, NULL, {methods_expr}) AS ways"),
        "candidates",
    )
    deduplicated = deduplicate_by_key(parsed.select("payload_id", "ways"), "payload_id")
    candidates = deduplicated.selectExpr(
        "payload_id", "inline(ways) AS (via, hosts)"
    ).selectExpr("payload_id", "via", "explode(hosts) AS host")
    valid_hosts = (
        suffixes.judge(candidates)
        .where("status = 'valid'")
        .groupBy("payload_id", "via")
        .agg(F.expr("sort_array(collect_list(host)) AS hosts"))
        .groupBy("payload_id")
        .agg(F.expr("max_by(struct(via, hosts), via = 'parser') AS found"))
    )
    return parsed.join(valid_hosts, "payload_id", "left").selectExpr(
        "* EXCEPT (ways, found)",
        "coalesce(found.via, 'parser') AS via",
        "coalesce(found.hosts, array()) AS hosts",
    )


def _candidate_hosts_expr(method_expr: str, is_valid: Callable[[str], str]) -> str:
    entries_expr = (
        f"if({method_expr} = 'parser', entries, {extract_hosts_from_text('text')})"
    )
    return f"filter(transform({entries_expr}, entry -> {normalise('entry')}), host -> {is_valid('host')})"


def _parse_for_hosts(fetches: Fetches, hosts_expr: str) -> DataFrame:
    has_hashes = f"{fetches.feeds.with_role('hashes').condition} AND status = 'ok'"
    return parse(
        replace(fetches, feeds=replace(fetches.feeds, ascii_only=True))
    ).selectExpr(
        "* EXCEPT (body, text, entries)",
        "coalesce(octet_length(body), 0) AS bytes",
        "entries IS NOT NULL AS usable",
        f"if({has_hashes}, {extract_hash_lines('text')}, {EMPTY_STRING_ARRAY}) AS hashes",
        f"if({IS_UNREADABLE}, body, NULL) AS body",
        hosts_expr,
    )


def quarantine(payloads: DataFrame) -> DataFrame:
    """Return the unreadable rows of decoded payloads, deduplicated, with their status and raw bytes."""
    unreadable = payloads.where(IS_UNREADABLE).select(
        "payload_id", "feed_id", "fetched_at", "status", "body"
    )
    return unreadable.dropDuplicates(["payload_id"])


def parse_payload_entries(fetches: Fetches) -> DataFrame:
    """Return one row per payload, with its ``status`` and ``entries``."""
    return deduplicate_by_key(
        parse(fetches).select("payload_id", "status", "entries"), "payload_id"
    )


def explode_entries(fetches: Fetches, position_col: str) -> DataFrame:
    """Return one row per payload entry, with its 1-based position in ``position_col``."""
    # A plain explode would push an empty-array filter down to the scan, parsing each payload twice.
    return (
        parse_payload_entries(fetches)
        .selectExpr("payload_id", "posexplode_outer(entries)")
        .where("col IS NOT NULL")
        .selectExpr("payload_id", f"pos + 1 AS {position_col}", "col AS entry")
    )


def parse_address_lines(fetches: Fetches) -> DataFrame:
    """Return one row per non-empty line of address payloads; ``entry`` is null if the line has no ``@``."""
    return (
        deduplicate_by_key(
            decode(fetches).select("feed_id", "payload_id", "text"), "payload_id"
        )
        .selectExpr("feed_id", "payload_id", f"posexplode({split_lines('text')})")
        .where("col != ''")
        .selectExpr(
            "feed_id",
            "payload_id",
            "pos + 1 AS line_no",
            f"{after_first_at('col')} AS entry",
        )
    )


def extract_hashes(fetches: Fetches) -> DataFrame:
    """Return one row per hash feed payload, with its ``status`` and ``hashes`` array."""
    hashes_expr = (
        f"coalesce({extract_hash_lines('text')}, {EMPTY_STRING_ARRAY}) AS hashes"
    )
    return deduplicate_by_key(
        decode(fetches).selectExpr("feed_id", "payload_id", "status", hashes_expr),
        "payload_id",
    )


def validate_entries(fetches: Fetches, suffixes: Suffixes) -> DataFrame:
    """Return each distinct entry with its normalised host, validation status and occurrence count."""
    entry_counts = (
        parse_payload_entries(fetches)
        .selectExpr("explode(array_compact(entries)) AS entry")
        .groupBy("entry")
        .count()
        .selectExpr("*", f"{normalise('entry')} AS host")
    )
    return suffixes.judge(entry_counts).selectExpr(
        "entry", "host", "status", "count AS occurrences"
    )


def extract_page_hosts(pages: DataFrame, suffixes: Suffixes) -> DataFrame:
    """Extract valid hosts from arbitrary web pages, with occurrence and page counts and the first page ID."""
    host_counts = (
        pages.selectExpr(
            "page_id", f"explode({extract_hosts_from_text('html')}) AS find"
        )
        .groupBy("page_id", F.expr(f"{normalise('find')} AS host"))
        .count()
        .groupBy("host")
        .agg(
            *exprs(
                "sum(count) AS occurrences",
                "count(*) AS pages",
                "min(page_id) AS first_page_id",
            )
        )
    )
    return suffixes.judge(host_counts).where("status = 'valid'").drop("status")
