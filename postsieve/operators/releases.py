"""Consistency checks, listing history and lookups for published releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.hosts import has_empty_label
from postsieve.functions.sql import exprs, literal
from postsieve.scale.joins import lookup, union_all
from postsieve.scale.stages import pin
from postsieve.sources.releases import (
    LIST_FILE,
    MX_FILE,
    SOURCE_MAP_FILE,
    STRICT_FILE,
    Release,
    strip_lines,
)
from postsieve.sources.suffixes import Suffixes

_HOST_FILES = (LIST_FILE, STRICT_FILE, MX_FILE, SOURCE_MAP_FILE)


def _count_in_file(file_name: str) -> str:
    return f"count_if(file_name = {literal(file_name)})"


def _select_listings(published_lines: DataFrame) -> DataFrame:
    """Select ``host`` and ``released_at`` for every line of each release's standard list."""
    lines = strip_lines(published_lines.where(f"file_name = {literal(LIST_FILE)}"))
    return lines.selectExpr("line AS host", "released_at")


def build_lookup_index(release: Release, published_lines: DataFrame) -> DataFrame:
    """Return one row per host in the release, with its list membership, sources and first listing time."""
    current_entries = release.entries(*_HOST_FILES).selectExpr(
        "entry AS host", "file_name", "src"
    )
    aggregations = exprs(
        f"{_count_in_file(LIST_FILE)} > 0 AS listed",
        f"{_count_in_file(STRICT_FILE)} > 0 AS in_strict",
        f"{_count_in_file(MX_FILE)} > 0 AS in_mx",
        "sort_array(collect_set(src)) AS sources",
        "min(released_at) AS first_listed_at",
    )
    hosts = (
        union_all(current_entries, _select_listings(published_lines))
        .groupBy("host")
        .agg(*aggregations)
    )
    return hosts.where("listed OR in_strict OR in_mx OR size(sources) > 0")


def audit(release: Release) -> DataFrame:
    """Check a release's files for consistency, returning one row per ``host`` and ``problem``."""
    is_listed = f"{_count_in_file(LIST_FILE)} > 0"
    checks = {
        "repeated": f"{_count_in_file(LIST_FILE)} > 1",
        "upper_case": f"{is_listed} AND host RLIKE '[A-Z]'",
        "not_in_strict": f"{is_listed} AND {_count_in_file(STRICT_FILE)} = 0",
        "no_source": f"{is_listed} AND {_count_in_file(SOURCE_MAP_FILE)} = 0",
        "mx_not_listed": f"NOT {is_listed} AND {_count_in_file(MX_FILE)} > 0",
    }
    problem_exprs = ", ".join(
        f"if({check}, '{problem}', NULL)" for problem, check in checks.items()
    )
    host_file_problems = (
        release.entries(*_HOST_FILES)
        .selectExpr("entry AS host", "file_name")
        .groupBy("host")
        .agg(F.expr(f"array({problem_exprs}) AS problems"))
        .selectExpr("host", "explode(array_compact(problems)) AS problem")
    )
    missing_hashes = (
        release.listed()
        .where(f"NOT {has_empty_label('host')}")
        .selectExpr("host", "sha1(host) AS sha1")
        .join(release.hashes(), "sha1", "left_anti")
    )
    return host_file_problems.union(missing_hashes.selectExpr("host", "'no_hash'"))


def rollup_by_registrable_domain(hosts: DataFrame, suffixes: Suffixes) -> DataFrame:
    """Aggregate distinct hosts by registrable domain, with the subdomain count and maximum depth."""
    depth_expr = r"size(split(host, r'\.')) - size(split(registrable, r'\.'))"
    return (
        suffixes.split(hosts)
        .groupBy("registrable", "suffix")
        .agg(
            *exprs(
                "count(registrable) AS hosts",
                "count_if(host != registrable) AS subdomains",
                "max(host = registrable) AS apex_listed",
                f"max({depth_expr}) AS max_depth",
            )
        )
        .where("hosts > 0")
    )


def build_release_calendar(published_lines: DataFrame) -> DataFrame:
    """Return one row per release, with ``released_at``, a 1-based ``release_no`` and the next release's time."""
    return pin(
        published_lines.select("released_at")
        .distinct()
        .selectExpr(
            "released_at",
            "row_number() OVER (ORDER BY released_at) AS release_no",
            "lead(released_at) OVER (ORDER BY released_at) AS replaced_at",
        )
    )


def compute_listing_intervals(
    published_lines: DataFrame, release_calendar: DataFrame
) -> DataFrame:
    """Return one row per host and run of consecutive releases that list it (gaps and islands).

    ``release_calendar`` is the output of ``build_release_calendar``. Lines are deduplicated first, so a
    host's window partition holds at most one row per release.
    """
    return (
        lookup(
            _select_listings(published_lines).distinct(),
            release_calendar,
            "released_at",
            "inner",
        )
        .selectExpr(
            "*",
            "release_no - row_number() OVER (PARTITION BY host ORDER BY release_no) AS missed",
        )
        .groupBy("host", "missed")
        .agg(
            *exprs(
                "min(released_at) AS listed_from",
                "max_by(replaced_at, release_no) AS listed_until",
                "count(*) AS releases",
            )
        )
        .selectExpr(
            "host",
            "row_number() OVER (PARTITION BY host ORDER BY missed) AS spell",
            "listed_from",
            "listed_until",
            "releases",
        )
    )


def compute_churn(intervals: DataFrame, release_calendar: DataFrame) -> DataFrame:
    """Count the total, added, removed and relisted hosts for each release."""
    events = intervals.selectExpr(
        "stack(2, listed_from, 1, 0, int(spell > 1), listed_until, 0, 1, 0) AS (released_at, added, removed, returned)"
    )
    return (
        events.where("released_at IS NOT NULL")
        .union(release_calendar.selectExpr("released_at", "0", "0", "0"))
        .groupBy("released_at")
        .agg(
            *exprs(
                "sum(added) AS added",
                "sum(removed) AS removed",
                "sum(returned) AS returned",
            )
        )
        .selectExpr(
            "released_at",
            "sum(added - removed) OVER (ORDER BY released_at) AS hosts",
            "added",
            "removed",
            "returned",
        )
    )
