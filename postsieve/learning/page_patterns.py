"""Learn a new extraction pattern for a page feed whose layout has changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.hosts import normalise
from postsieve.functions.sql import exprs, literal
from postsieve.operators.payloads import parse
from postsieve.scale.joins import JoinSide, lookup
from postsieve.scale.ordering import top_n_per_group
from postsieve.scale.stages import pin
from postsieve.sources.fetches import Fetches
from postsieve.sources.suffixes import Suffixes

HOST_GROUP = r"([a-z0-9-]{1,63}\.[a-z0-9.-]{2,189})"
# Captures the preceding tag, attribute name or quote, the host, and the following character.
_HOST_CONTEXT_REGEX = rf"""(?i)(<[^<>]++>|(?<![\w-])[\w-]++=["']|&quot;|["'])\s*+@?{HOST_GROUP}(?=([^\w.-]))"""


def learn_patterns(
    fetches: Fetches,
    suffixes: Suffixes,
    known_hosts: DataFrame,
    min_known: int = 3,
    min_known_ratio: float = 0.25,
) -> DataFrame:
    """Return one row per feed that stopped matching and for which a new ``pattern`` could be learned.

    Candidate patterns are built from the markup around each host in the pages fetched since the feed's last match.
    The candidate matching the most distinct known hosts is selected. It must match at least ``min_known`` of them,
    which excludes footers, and they must make up at least ``min_known_ratio`` of its matches. The selected pattern
    is then applied like a regular feed pattern, and the counts report what it recovers from the unmatched pages.
    """
    unmatched_pages = _find_unmatched_pages(fetches)
    known_lookup = JoinSide.of(known_hosts.selectExpr("host", "true AS known"))
    candidates = (
        lookup(
            _extract_candidate_patterns(unmatched_pages).distinct(),
            known_lookup,
            "host",
        )
        .groupBy("feed_id", "pattern")
        .agg(*exprs("count(known) AS known", "count(*) AS found"))
        .where(f"known >= {min_known} AND known >= {min_known_ratio} * found")
    )
    best_patterns = top_n_per_group(
        candidates, ["feed_id"], "known DESC, found, pattern", 1
    ).select("feed_id", "pattern")
    matches_expr = (
        f"transform(regexp_extract_all(text, pattern, 1), find -> {normalise('find')})"
    )
    extracted = lookup(unmatched_pages, best_patterns, "feed_id", "inner").selectExpr(
        "* EXCEPT (text)", f"explode_outer({matches_expr}) AS host"
    )
    recovered = suffixes.judge(extracted).withColumn(
        "host", F.expr("if(status = 'valid', host, NULL)")
    )
    return (
        lookup(recovered, known_lookup, "host")
        .groupBy("feed_id", "pattern")
        .agg(
            *exprs(
                "min(fetched_at) AS broken_since",
                "count(DISTINCT payload_id) AS pages",
                "count(DISTINCT if(host IS NULL, NULL, payload_id)) AS pages_recovered",
                "count(DISTINCT host) AS hosts",
                "count(DISTINCT if(known, host, NULL)) AS known_hosts",
            )
        )
    )


def _find_unmatched_pages(fetches: Fetches) -> DataFrame:
    parsed = parse(fetches).selectExpr("*", "array_size(entries) > 0 AS works")
    pages = pin(
        parsed.selectExpr(
            "feed_id",
            "payload_id",
            "fetched_at",
            "works",
            "if(works, NULL, text) AS text",
        )
    )
    last_matched = (
        pages.where("works")
        .groupBy("feed_id")
        .agg(F.expr("max(fetched_at) AS last_worked_at"))
    )
    return (
        lookup(pages.where("NOT works"), last_matched, "feed_id")
        .where("last_worked_at IS NULL OR fetched_at > last_worked_at")
        .select("feed_id", "payload_id", "fetched_at", "text")
    )


def _extract_candidate_patterns(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` occurrence, with a candidate ``pattern`` built from the surrounding markup."""
    before, host, after = (
        f"regexp_extract_all(text, {literal(_HOST_CONTEXT_REGEX)}, {group})"
        for group in (1, 2, 3)
    )
    host_pattern = literal(rf"\s*@?{HOST_GROUP}(?=")
    matches = pages.selectExpr(
        "feed_id",
        f"inline(arrays_zip({before}, {host}, {after})) AS (before, find, after)",
    )
    return matches.selectExpr(
        "feed_id",
        f"concat('(?i)', {_markup_to_pattern('before')}, {host_pattern}, {_markup_to_pattern('after')}, ')') AS pattern",
        f"{normalise('find')} AS host",
    )


def _markup_to_pattern(markup_expr: str) -> str:
    """Build a SQL expression that converts markup to a regex, allowing numbers and whitespace to vary."""
    escaped = (
        rf"regexp_replace(lower({markup_expr}), r'[\\^$.|?*+()\[\]{{}}]', r'\\$0')"
    )
    return rf"regexp_replace(regexp_replace({escaped}, '[0-9]+', r'\\d+'), r'\s+', r'\\s+')"
