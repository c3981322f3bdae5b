"""Analyse the graph of domains and their shared mail servers.

Domains are heavily skewed towards a few servers, so ``server`` is only used as a grouping key or joined
through ``lookup``. ``routes`` is always the output of ``dns.build_mail_routes``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs
from postsieve.operators.catalogue import service_hosts, service_servers
from postsieve.scale.components import label_components
from postsieve.scale.joins import lookup, union_all
from postsieve.scale.stages import pin
from postsieve.sources.releases import Release


def server_links(routes: DataFrame, release: Release) -> DataFrame:
    """Return one row per mail-accepting ``host`` and ``server``, with the host's ``verdict`` if it is on a list."""
    labelled = routes.where("refusal IS NULL").join(release.verdicts(), "host", "left")
    return labelled.selectExpr(
        "host",
        "verdict",
        "verdict <=> 'throwaway' AS listed",
        "explode(servers) AS server",
    )


def build_server_profiles(links: DataFrame, services: DataFrame) -> DataFrame:
    """Return the total and listed host counts per ``server``, and whether it belongs to a catalogued service."""
    return (
        union_all(links, service_servers(services).select("server", "service"))
        .groupBy("server")
        .agg(
            *exprs(
                "count(host) AS hosts",
                "count_if(listed) AS listed_hosts",
                "count(service) > 0 AS catalogued",
            )
        )
        .where("hosts > 0")
    )


def find_unlisted_siblings(
    links: DataFrame, services: DataFrame, min_listed: int = 3
) -> DataFrame:
    """Find hosts that are not on any list but use an uncatalogued server that mostly serves listed hosts."""
    links = pin(links)
    suspect_servers = build_server_profiles(links, services).where(
        f"NOT catalogued AND listed_hosts >= {min_listed} AND listed_hosts * 2 > hosts"
    )
    return (
        lookup(
            links.where("verdict IS NULL"),
            suspect_servers.select("server", "listed_hosts"),
            "server",
            "inner",
        )
        .groupBy("host")
        .agg(
            *exprs(
                "min_by(server, struct(-listed_hosts, server)) AS server",
                "max(listed_hosts) AS listed_hosts",
            )
        )
    )


def find_delisting_candidates(
    verdicts: DataFrame, release: Release, services: DataFrame
) -> DataFrame:
    """Find listed hosts with a single source whose mail servers all belong to free or paid services."""
    single_source_hosts = (
        union_all(release.listed(), release.claims())
        .groupBy("host")
        .agg(*exprs("max(listed) AND count(src) = 1 AS single", "max(src) AS src"))
        .where("single")
    )
    provider_servers = service_servers(
        services.where("service_type IN ('free', 'paid')")
    )
    host_servers = single_source_hosts.join(
        verdicts.where("reason = 'mx_ok'"), "host"
    ).selectExpr("host", "src", "explode(servers) AS server")
    return (
        lookup(
            host_servers,
            provider_servers.groupBy("server").agg(F.expr("min(service) AS service")),
            "server",
        )
        .groupBy("host", "src")
        .agg(F.expr("if(count(service) = count(*), min(service), NULL) AS service"))
        .where("service IS NOT NULL")
    )


def find_operator_clusters(
    links: DataFrame, checks: DataFrame, services: DataFrame
) -> DataFrame:
    """Cluster hosts into connected components by shared servers or shared server IP addresses.

    Servers of catalogued services are excluded because unrelated hosts share them. Only servers are graph nodes.
    Each host or address links its servers to the first one, which avoids generating edges for all pairs.
    """
    private_links = lookup(
        links,
        service_servers(services).select("server").distinct(),
        "server",
        "left_anti",
    )
    hosts = pin(
        private_links.groupBy("host", "listed").agg(
            F.expr("sort_array(collect_list(server)) AS servers")
        )
    )
    host_edges = hosts.selectExpr("servers[0] AS a", "explode(servers) AS b")

    addresses = pin(
        checks.where("usable")
        .join(host_edges.selectExpr("b AS name").distinct(), "name")
        .selectExpr("name AS b", "explode(records) AS address")
    )
    first_server_by_address = addresses.groupBy("address").agg(F.expr("min(b) AS a"))
    address_edges = lookup(addresses, first_server_by_address, "address").select(
        "a", "b"
    )

    members = hosts.selectExpr("host", "listed", "servers[0] AS component")
    members = pin(
        label_components(members, "component", host_edges.union(address_edges))
    )
    clusters = members.groupBy("component").agg(
        *exprs(
            "min(host) AS cluster",
            "count(*) AS cluster_hosts",
            "count_if(listed) AS cluster_listed",
        )
    )
    return lookup(members, clusters, "component").select(
        "host", "cluster", "cluster_hosts", "cluster_listed"
    )


def propagate_risk(
    routes: DataFrame, release: Release, services: DataFrame, iterations: int = 10
) -> DataFrame:
    """Propagate ``risk`` from listed (1) and catalogued (0) hosts to unlabelled hosts that share their servers.

    Each iteration sets a server's risk to the mean of its hosts, then an unlabelled host's to the mean of its servers.
    Hosts with the same role and servers get the same score, so iterations run on those groups instead of on hosts.
    """
    hosts = pin(
        _with_roles(
            routes.where("refusal IS NULL AND size(servers) > 0"), release, services
        )
    )
    groups = hosts.groupBy("role", "servers").agg(F.expr("count(*) AS hosts"))
    # Checkpoint the generated IDs so they stay stable across task retries.
    groups_with_ids = groups.withColumn("group_id", F.monotonically_increasing_id())
    edges = pin(
        groups_with_ids.selectExpr(
            "group_id", "role", "hosts", "explode(servers) AS server"
        )
    )

    def build_risk_expr(mean_server_risk: str) -> str:
        return f"CASE role WHEN 'listed' THEN 1D WHEN 'trusted' THEN 0D ELSE {mean_server_risk} END AS risk"

    def compute_server_risks(links: DataFrame, mean_server_risk: str) -> DataFrame:
        group_risks = links.selectExpr(
            "server", "hosts", build_risk_expr(mean_server_risk)
        )
        return group_risks.groupBy("server").agg(
            F.expr("sum(risk * hosts) / sum(hosts) AS value")
        )

    server_risks = compute_server_risks(edges, "0D")
    for _ in range(iterations - 1):
        server_risks = compute_server_risks(
            lookup(edges, server_risks, "server"),
            "avg(value) OVER (PARTITION BY group_id)",
        )
    return (
        lookup(
            hosts.selectExpr("host", "role", "explode(servers) AS server"),
            server_risks,
            "server",
        )
        .groupBy("host", "role")
        .agg(F.expr(build_risk_expr("avg(value)")))
    )


def _with_roles(routes: DataFrame, release: Release, services: DataFrame) -> DataFrame:
    labelled_hosts = union_all(release.listed(), service_hosts(services).select("host"))
    roles = labelled_hosts.groupBy("host").agg(
        F.expr("if(max(listed), 'listed', 'trusted') AS role")
    )
    return routes.join(roles, "host", "left").selectExpr(
        "host", "coalesce(role, 'open') AS role", "servers"
    )
