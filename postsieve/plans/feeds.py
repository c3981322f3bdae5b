"""Jobs that profile and compare feeds."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import dns, feed_stats, scrape, source_value
from postsieve.operators.harvest import Harvest
from postsieve.operators.payloads import extract_valid_hosts
from postsieve.scale.overlaps import estimate_similarities, signatures
from postsieve.scale.stages import run_concurrently
from postsieve.sources.feeds import Feeds
from postsieve.sources.fetches import Fetches, read_with_suffixes
from postsieve.sources.releases import Release
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.storage.tables import save_table


def feed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed catalogue as loaded by a run, with each feed's recorded poll, payload and byte counts."""
    tables = TableReader(spark, data_dir)
    return feed_stats.build_inventory(
        tables["feeds"], Feeds.load(tables["feeds"]), tables["payloads"]
    )


def feed_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's fetches by outcome, to show which feeds are failing and why."""
    return feed_stats.count_fetch_outcomes(Fetches.read(TableReader(spark, data_dir)))


def scrape_stop_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stop rule to each poll of a rotating site, reporting hosts found before the stop and missed after it."""
    return scrape.summarise_polls(
        Harvest.read(TableReader(spark, data_dir), Feeds.scraped).scraped
    )


def feed_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence for the list: one row per feed and host, with its observation count and time range."""
    return Harvest.read(TableReader(spark, data_dir), Feeds.naming_hosts).feed_hosts()


def override_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowlisted and greylisted hosts, flagging those on both lists as a ``conflict``."""
    overrides = Harvest.read(TableReader(spark, data_dir), Feeds.overriding).overrides()
    return overrides.selectExpr("*", "allowed AND grey AS conflict")


def feed_found_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the growth of the host pool as feeds are processed in order, and each feed's contribution."""
    tables = TableReader(spark, data_dir)
    return feed_stats.count_found_and_added(
        tables["feeds"], Harvest.read(tables, Feeds.naming_hosts)
    )


def host_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collected host's provenance and strength of evidence, for reviewing disputed entries."""
    return feed_stats.compute_provenance(
        Harvest.read(TableReader(spark, data_dir), Feeds.naming_hosts)
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact intersections and differences of the feeds' host sets, to identify redundant feeds."""
    return feed_stats.compute_overlap(
        Harvest.read(TableReader(spark, data_dir), Feeds.naming_hosts)
    )


def feed_mirrors_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Find pairs of feeds with near-duplicate host sets, whose agreement is not independent confirmation.

    Only the stored ``signatures`` are compared, each containing at most a thousand hashes.
    """
    harvest = Harvest.read(TableReader(spark, data_dir), Feeds.naming_hosts)
    folder = Folder.for_job(spark, "mirrors", out_dir) / "signatures"
    feed_signatures = save_table(
        signatures(harvest.sightings(once=False), "feed_id", "host"), folder
    )
    pairs = estimate_similarities(feed_signatures, "feed_id")
    return pairs.where(f"similarity >= {min_similarity}").toDF(
        "feed_a", "feed_b", "similarity"
    )


def feed_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard comparing each feed's overridden and undeliverable hosts with the hosts unique to it."""
    tables = TableReader(spark, data_dir)
    return feed_stats.build_scorecard(
        *run_concurrently(
            lambda: Harvest.read(tables, Feeds.known),
            lambda: dns.mx_verdicts(tables["dns_lookups"]),
        )
    )


def feed_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's median and 90th percentile lag behind the first feed to report a host."""
    return feed_stats.compute_lead_times(
        Harvest.read(TableReader(spark, data_dir), Feeds.naming_hosts)
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages (three or more consecutive polls with no hosts) and their end times."""
    fetches, suffixes = read_with_suffixes(
        TableReader(spark, data_dir), Feeds.naming_hosts
    )
    return feed_stats.find_outages(extract_valid_hosts(fetches, suffixes))


def feed_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts that would be delisted and the sign-ups that would be missed if each source were removed."""
    tables = TableReader(spark, data_dir)
    return source_value.compute_removal_impact(Release.read(tables), tables["signups"])


def feed_trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trust score per source of the current release, based on agreement with other high-scoring sources."""
    return source_value.compute_trust_scores(
        Release.read(TableReader(spark, data_dir)).claims()
    )


def feed_cover_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by marginal gain in hosts, stopping once the list is fully covered."""
    return source_value.greedy_set_cover(Release.read(TableReader(spark, data_dir)))
