"""Jobs that analyse the DNS log for mail deliverability and shared mail servers."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import dns, mail_servers
from postsieve.operators.harvest import Harvest
from postsieve.operators.signups import with_signup_counts
from postsieve.scale.stages import run_concurrently
from postsieve.sources.feeds import Feeds
from postsieve.sources.releases import Release
from postsieve.sources.tables import TableReader


def _load_mail_routes(tables: TableReader) -> DataFrame:
    return dns.build_mail_routes(dns.get_latest_answers(tables["dns_lookups"]))


def _load_address_checks(tables: TableReader) -> DataFrame:
    return dns.address_checks(dns.get_latest_answers(tables["dns_lookups"]))


def _load_server_links(tables: TableReader) -> DataFrame:
    return mail_servers.server_links(_load_mail_routes(tables), Release.read(tables))


def dns_address_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each name is publicly reachable, based on its latest A record lookup."""
    return _load_address_checks(TableReader(spark, data_dir)).drop("records")


def mx_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each domain with an MX lookup can receive mail, along with the reason."""
    return dns.mx_verdicts(TableReader(spark, data_dir)["dns_lookups"]).drop(
        "checked_at"
    )


def allowlist_mx_health(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find allow and grey list entries that no longer receive mail and can be removed.

    In strict mode the grey list is not applied as an override, so only allowlisted hosts are checked.
    """
    tables = TableReader(spark, data_dir)
    harvest, verdicts = run_concurrently(
        lambda: Harvest.read(tables, Feeds.overriding),
        lambda: dns.mx_verdicts(tables["dns_lookups"]),
    )
    return dns.find_overrides_without_mx(
        harvest.overrides(), verdicts, keep_grey=strict
    )


def mail_server_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and listed hosts per mail server, to identify servers dedicated to disposable email."""
    tables = TableReader(spark, data_dir)
    profiles = mail_servers.build_server_profiles(
        _load_server_links(tables), tables["services"]
    )
    return profiles.join(
        _load_address_checks(tables).selectExpr("name AS server", "usable"),
        "server",
        "left",
    ).selectExpr(
        "server",
        "hosts",
        "listed_hosts",
        "listed_hosts / hosts AS listed_share",
        "coalesce(usable, false) AS usable",
        "catalogued",
    )


def unlisted_mx_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing candidates: unlisted domains whose mail server mostly serves listed domains.

    Each row includes the number of sign-ups that listing the domain would have caught.
    """
    tables = TableReader(spark, data_dir)
    return with_signup_counts(
        mail_servers.find_unlisted_siblings(
            _load_server_links(tables), tables["services"]
        ),
        tables["signups"],
    )


def delisting_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely false positives: listed domains reported by only one source and hosted by a regular mail provider."""
    tables = TableReader(spark, data_dir)
    verdicts, release = run_concurrently(
        lambda: dns.mx_verdicts(tables["dns_lookups"]), lambda: Release.read(tables)
    )
    return mail_servers.find_delisting_candidates(verdicts, release, tables["services"])


def operator_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains by the connected components of the graph of mail servers and their addresses."""
    tables = TableReader(spark, data_dir)
    return mail_servers.find_operator_clusters(
        _load_server_links(tables), _load_address_checks(tables), tables["services"]
    )


def host_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk score from 0 to 1 for each domain with mail servers, based on the domains sharing those servers."""
    tables = TableReader(spark, data_dir)
    return mail_servers.propagate_risk(
        _load_mail_routes(tables), Release.read(tables), tables["services"]
    )
