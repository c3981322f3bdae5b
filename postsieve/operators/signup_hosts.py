"""Analyse sign-up hosts: provider attribution, subdomains of listed hosts, typos and unknown hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.hosts import normalise_dns_name
from postsieve.functions.sql import exprs
from postsieve.operators.catalogue import service_hosts, service_servers
from postsieve.operators.signups import (
    distinct_hosts,
    hash_hosts,
    join_on_host,
    count_signups_per_host,
    with_host,
)
from postsieve.scale.joins import lookup, union_all
from postsieve.scale.near_matches import join_within_one_edit
from postsieve.scale.stages import pin, pin_measured
from postsieve.sources.releases import Release
from postsieve.sources.suffixes import Suffixes


def attribute_providers(
    signups: DataFrame, services: DataFrame, routes: DataFrame
) -> DataFrame:
    """Attribute each sign-up host to a catalogued service, matching on host and falling back to MX servers."""
    service_expr = "struct(service, service_type, signup_verification)"
    service_by_server = (
        service_servers(services)
        .groupBy("server")
        .agg(F.expr(f"min({service_expr}) AS by_mx"))
    )
    mx_matches = lookup(
        routes.selectExpr("host", "explode(servers) AS server"),
        service_by_server,
        "server",
        "inner",
    )
    provider_hosts = service_hosts(services).selectExpr(
        "host", f"{service_expr} AS by_host"
    )
    return (
        union_all(count_signups_per_host(signups), provider_hosts, mx_matches)
        .groupBy("host")
        .agg(
            *exprs(
                "sum(signups) AS signups",
                "min(by_host) AS by_host",
                "min(by_mx) AS by_mx",
            )
        )
        .where("signups IS NOT NULL")
        .selectExpr(
            "host",
            "signups",
            "CASE WHEN by_host IS NOT NULL THEN 'host' WHEN by_mx IS NOT NULL THEN 'mx' ELSE 'none' END AS matched_by",
            "coalesce(by_host, by_mx) AS provider",
        )
        .select("host", "signups", "matched_by", "provider.*")
    )


def find_subdomain_matches(
    signups: DataFrame, release: Release, suffixes: Suffixes
) -> DataFrame:
    """Find unlisted sign-up hosts with a listed parent domain, searching up to the registrable domain."""
    listed_hosts, metrics = pin_measured(
        release.listed().selectExpr("host AS parent"),
        labels=f"max({_labels('parent')})",
    )
    # A matching parent cannot have more labels than the deepest listed host, so cap the search depth there.
    max_depth_expr = f"least({_labels('host')}, {metrics['labels'] or 0})"
    depths_expr = f"if({_labels('registrable')} <= {max_depth_expr}, sequence({_labels('registrable')}, {max_depth_expr}), NULL)"
    candidates = (
        suffixes.split(distinct_hosts(signups))
        .selectExpr(
            "host", f"explode(if(host != registrable, {depths_expr}, NULL)) AS depth"
        )
        .selectExpr("host", "depth", "substring_index(host, '.', -depth) AS parent")
    )
    matches = (
        lookup(candidates, listed_hosts, "parent", "left_semi")
        .groupBy("host")
        .agg(F.expr("substring_index(host, '.', -max(depth)) AS listed_parent"))
        .where("listed_parent != host")
    )
    return (
        join_on_host(with_host(signups, "signup_id", "site_id"), matches, "inner")
        .distinct()
        .groupBy("host", "listed_parent")
        .agg(*exprs("count(*) AS signups", "count(DISTINCT site_id) AS sites"))
    )


def _labels(host: str) -> str:
    return f"(length({host}) - length(replace({host}, '.')) + 1)"


def find_lookalikes(
    signups: DataFrame, services: DataFrame, release: Release
) -> DataFrame:
    """Pair each non-provider sign-up host with every provider host at edit distance 1."""
    provider_hosts = pin(service_hosts(services).select("host").distinct())
    all_hosts = union_all(
        count_signups_per_host(signups),
        provider_hosts.selectExpr("host", "true AS provider"),
        release.listed(),
    )
    non_provider_hosts = (
        all_hosts.groupBy("host")
        .agg(
            *exprs(
                "sum(signups) AS signups",
                "count(listed) > 0 AS listed",
                "count(provider) AS providers",
            )
        )
        .where("signups IS NOT NULL AND providers = 0")
        .drop("providers")
    )
    pairs = join_within_one_edit(
        non_provider_hosts,
        "host",
        provider_hosts.toDF("provider_host"),
        "provider_host",
    )
    return pairs.select("host", "provider_host", "signups", "listed")


def find_frequent_unknown_hosts(
    signups: DataFrame,
    services: DataFrame,
    release: Release,
    share_denominator: int = 500,
) -> DataFrame:
    """Find hosts in no list or service that account for at least ``1 / share_denominator`` of such sign-ups.

    Counts are exact. Known hosts, which account for most rows, are filtered out before any shuffle.
    """
    known_hosts = (
        release.verdicts()
        .select("host")
        .union(service_hosts(services).select("host"))
        .distinct()
    )
    unmatched_signups = join_on_host(
        with_host(signups, "signup_id").where("host IS NOT NULL"),
        known_hosts,
        "left_anti",
    )
    counts, metrics = pin_measured(
        unmatched_signups.distinct().groupBy("host").agg(F.expr("count(*) AS signups")),
        total="sum(signups)",
    )
    total = metrics["total"] or 0
    return counts.where(f"signups * {share_denominator} >= {total}").selectExpr(
        "*", f"{total}L AS total"
    )


def resolve_hashes(
    release: Release, signups: DataFrame, dns_lookups: DataFrame, services: DataFrame
) -> DataFrame:
    """Return each published ``sha1`` that matches no listed host, with its ``host`` if an input table has it.

    ``seen_in`` lists the tables containing the host. Each distinct host is hashed once.
    """
    candidate_hosts = union_all(
        count_signups_per_host(signups).selectExpr("*", "'signups' AS origin"),
        dns_lookups.selectExpr(
            f"{normalise_dns_name('name')} AS host", "'dns' AS origin"
        ),
        service_hosts(services).selectExpr("host", "service", "'catalogue' AS origin"),
        release.listed().selectExpr("lower(host) AS host", "'listed' AS origin"),
    )
    aggregations = exprs("sum(signups) AS signups", "min(service) AS service")
    hashed_hosts = hash_hosts(
        candidate_hosts.groupBy("host").agg(
            F.expr("collect_set(origin) AS origins"), *aggregations
        )
    )
    published_hashes = release.hashes().where(r"sha1 RLIKE r'\A[0-9a-f]{40}\z'")
    seen_in_expr = (
        "sort_array(array_distinct(flatten(collect_set(origins)))) AS seen_in"
    )
    return (
        published_hashes.join(hashed_hosts, "sha1", "left")
        .groupBy("sha1")
        .agg(*exprs("max(ascii_host) AS host", seen_in_expr), *aggregations)
        .where("NOT array_contains(seen_in, 'listed')")
        .fillna({"signups": 0})
    )
