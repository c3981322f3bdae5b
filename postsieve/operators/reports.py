"""Parse, triage, reply to and rank false-positive reports about listed domains."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import (
    EMPTY_STRING_ARRAY,
    exprs,
    render_template,
    let,
    literal,
)
from postsieve.functions.text import extract_markdown_section
from postsieve.operators.signups import with_signup_counts
from postsieve.scale.joins import lookup
from postsieve.scale.ordering import number_rows
from postsieve.scale.stages import pin
from postsieve.sources.feeds import Feeds
from postsieve.sources.releases import LIST_FILE, SOURCE_MAP_FILE, Release

REPLY_TEMPLATES = {
    "not_listed": (
        "We looked up **{domain}**: it is not listed in the current release, so there is nothing to remove.\n\n"
        "If a site still refuses the domain, that site uses an older copy of the list or a different one."
    ),
    "external_only": (
        "**{domain}** is listed because these outside sources name it:\n\n{sources}\n\n"
        "We do not edit them. Please ask each of these sources to drop the domain; "
        "it leaves our list with the first release after they all have."
    ),
    "managed": (
        "**{domain}** is listed, and one of its sources is ours, so a keeper will review the entry.\n\n"
        "Source named in the report: {claimed}\n\nSources that list the domain:\n\n{sources}"
    ),
}
# Reply fragments for a forge-hosted file, any other source, an empty source list and a missing claimed source.
FORGE_LINK = (
    "- [{user}/{repository}/{path}](https://{site}/{user}/{repository}/blob/{branch}/{path}) "
    "([report false positive to source](https://{site}/{user}/{repository}/issues/new))"
)
PLAIN_LINK = "- [{src}]({src})"
NO_SOURCES = "_No sources found._"
NO_CLAIM = "(not provided)"


@dataclass(frozen=True)
class Forge:
    """Hostnames of a code hosting service: one for raw files, one for the web UI and issue tracker."""

    raw_site: str = "raw.forge.example"
    web_site: str = "forge.example"


def read_sections(reports: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated reports with the given columns and the parsed ``domain`` and ``claimed_source``."""
    return extract_sections(reports, *columns).distinct()


def extract_sections(reports: DataFrame, *columns: str) -> DataFrame:
    """Extract the same columns as ``read_sections``, without deduplicating."""
    return reports.selectExpr(
        "report_id",
        *columns,
        f"{extract_markdown_section('body', 'Domain name')} AS domain",
        f"{extract_markdown_section('body', 'Source list')} AS claimed_source",
    )


def triage(sections: DataFrame, release: Release, feeds: Feeds) -> DataFrame:
    """Add each report's ``verdict`` and the ``sources`` that list its domain.

    Domains are matched exactly as written, and a report without one is ``skipped``. A listed domain is
    ``managed`` if any of its sources is maintained internally, otherwise ``external_only``.
    """
    sections = pin(sections)
    listed_domains = _find_listed_domains(
        sections.select("domain").distinct(), release, feeds
    )
    return lookup(sections, listed_domains, "domain").selectExpr(
        *sections.columns,
        "if(domain = '', 'skipped', coalesce(verdict, 'not_listed')) AS verdict",
        f"coalesce(sources, {EMPTY_STRING_ARRAY}) AS sources",
    )


def _find_listed_domains(
    domains: DataFrame, release: Release, feeds: Feeds
) -> DataFrame:
    """Filter to listed domains, adding their ``verdict`` and one source per line of the source map."""
    entries = release.entries(LIST_FILE, SOURCE_MAP_FILE).selectExpr(
        "entry AS domain", "src"
    )
    is_managed = feeds.where(lambda feed: feed.is_external is False).has_src("src")
    source_counts_expr = (
        "sort_array(collect_list(struct(src, count)) FILTER (WHERE src IS NOT NULL))"
    )
    return (
        lookup(entries, domains, "domain", "left_semi")
        .groupBy("domain", "src")
        .count()
        .selectExpr("*", f"{is_managed} AS managed")
        .groupBy("domain")
        .agg(
            *exprs(
                "max(src IS NULL) AS listed",
                "max(managed) AS managed",
                f"{source_counts_expr} AS claims",
            )
        )
        .where("listed")
        .selectExpr(
            "domain",
            "if(managed, 'managed', 'external_only') AS verdict",
            "flatten(transform(claims, claim -> array_repeat(claim.src, int(claim.count)))) AS sources",
        )
    )


def _source_link(src: str, forge: Forge) -> str:
    raw_url_prefix = f"https://{forge.raw_site}/"
    path_parts = {
        name: f"part[{i}]"
        for i, name in enumerate(["user", "repository", "branch", "path"])
    }
    link_expr = f"""if(
        startswith({src}, {literal(raw_url_prefix)}) AND size(part) = 4,
        {render_template(FORGE_LINK, site=literal(forge.web_site), **path_parts)},
        {render_template(PLAIN_LINK, src=src)})"""
    return let(
        "part", f"split(substring({src}, {len(raw_url_prefix) + 1}), '/', 4)", link_expr
    )


def draft_replies(triaged_reports: DataFrame, forge: Forge = Forge()) -> DataFrame:
    """Render a Markdown ``reply`` for each report that specifies a domain."""
    claimed_expr = f"if(claimed_source = '', {literal(NO_CLAIM)}, claimed_source)"
    when_clauses = " ".join(
        f"WHEN '{verdict}' THEN {render_template(template, domain='domain', sources='sources_block', claimed=claimed_expr)}"
        for verdict, template in REPLY_TEMPLATES.items()
    )
    links_expr = (
        rf"array_join(transform(sources, src -> {_source_link('src', forge)}), '\n')"
    )
    return (
        triaged_reports.where("verdict != 'skipped'")
        .selectExpr(
            "*",
            f"if(size(sources) = 0, {literal(NO_SOURCES)}, {links_expr}) AS sources_block",
        )
        .selectExpr(
            "report_id",
            "verdict",
            "sources_block",
            f"CASE verdict {when_clauses} END AS reply",
        )
    )


def build_review_queue(
    reports: DataFrame, release: Release, feeds: Feeds, signups: DataFrame
) -> DataFrame:
    """Rank reported domains that are listed: managed domains first, then by reporter and sign-up counts."""
    aggregations = (
        "count(*) AS reports",
        "count(DISTINCT reporter_id) AS reporters",
        "min(opened_at) AS first_opened_at",
    )
    report_stats = pin(
        read_sections(reports, "reporter_id", "opened_at")
        .groupBy("domain")
        .agg(*exprs(*aggregations))
    )
    listed_domains = (
        _find_listed_domains(report_stats.select("domain"), release, feeds)
        .drop("sources")
        .join(report_stats, "domain")
    )
    sort_keys = (
        F.expr("verdict != 'managed'"),
        F.desc("reporters"),
        F.desc("signups"),
        "host",
    )
    ranked = number_rows(
        with_signup_counts(listed_domains.withColumnRenamed("domain", "host"), signups),
        *sort_keys,
    )
    return ranked.rows.withColumnsRenamed({"host": "domain", "position": "rank"})
