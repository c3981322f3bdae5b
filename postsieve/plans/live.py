"""Ingestion jobs that append new input to the tables in the data folder ``out_dir``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postsieve.live.clients import DnsClient, FeedClient
from postsieve.live.polling import FeedFetcher, Pacing, poll_feeds
from postsieve.live.resolving import (
    DnsResolver,
    make_log_resolver,
    make_network_resolver,
    resolve_mail_records,
)
from postsieve.scale.stages import pin
from postsieve.sources.feeds import Feeds
from postsieve.sources.releases import Release
from postsieve.sources.suffixes import SuffixRules
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder


def feed_fetch_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: FeedFetcher = FeedClient(),
    polling_config: Pacing = Pacing(),
) -> DataFrame:
    """Poll all feeds over the network, append the raw payloads to the landing table, and return them."""
    tables = TableReader(spark, data_dir)
    landing = TableReader(spark, Folder.for_job(spark, "fetched", out_dir).path)
    poll_id = poll_feeds(
        Feeds.load(tables["feeds"]),
        SuffixRules.load(tables["suffix_rules"]),
        client,
        landing,
        polling_config,
    )
    return landing["payloads"].where(f"poll_id = {poll_id}")


def dns_resolve_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: Callable[[str, str], tuple] = DnsClient(),
    threads: int = 10,
) -> DataFrame:
    """Resolve each listed host's mail servers and their IP addresses over the network, and store the answers."""
    return _land_answers(
        TableReader(spark, data_dir), make_network_resolver(client, threads), out_dir
    )


def dns_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the latest DNS log answers needed to verify the listed hosts, and store them without duplicates."""
    tables = TableReader(spark, data_dir)
    return _land_answers(tables, make_log_resolver(tables["dns_lookups"]), out_dir)


def _land_answers(
    tables: TableReader, resolver: DnsResolver, out_dir: str | None
) -> DataFrame:
    landing = TableReader(
        tables.spark, Folder.for_job(tables.spark, "resolved", out_dir).path
    )
    answers = pin(resolve_mail_records(Release.read(tables).listed(), resolver))
    new_answers = answers.join(
        landing.or_empty("dns_lookups"), "lookup_id", "left_anti"
    )
    new_answers.write.mode("append").parquet(landing.path("dns_lookups"))
    return answers
