"""Jobs that expose each parsing stage, from raw payloads to valid hosts."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.functions.parsers import extract_csv_column
from postsieve.functions.sql import exprs
from postsieve.operators import payloads
from postsieve.operators.harvest import Harvest
from postsieve.scale.repeats import deduplicate_by_key
from postsieve.scale.stages import pin, ensure_parallelism, run_concurrently
from postsieve.sources.feeds import Feeds, Parser
from postsieve.sources.fetches import Fetches, read_with_suffixes
from postsieve.sources.suffixes import SuffixRules, parse_rules
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.storage.tables import save_table


def _read_fetches_for_parser(
    spark: SparkSession, data_dir: str, parser_name: str
) -> Fetches:
    return Fetches.read(
        TableReader(spark, data_dir), lambda feeds: feeds.parsed_as(parser_name)
    )


def payload_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each payload's text or failure status to ``decoded``, and copy the failures to ``quarantine``."""
    out = Folder.for_job(spark, "decode", out_dir)
    decoded = payloads.decode(Fetches.read(TableReader(spark, data_dir))).selectExpr(
        "payload_id",
        "feed_id",
        "fetched_at",
        "status",
        "text",
        "if(text IS NULL, body, NULL) AS body",
    )
    stored = save_table(deduplicate_by_key(decoded, "payload_id"), out / "decoded")
    save_table(payloads.quarantine(stored), out / "quarantine")
    return stored.select("payload_id", "status", "text")


def list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of plain-text lists with their line numbers, skipping blank lines and comments."""
    return payloads.explode_entries(
        _read_fetches_for_parser(spark, data_dir, "lines"), "line_no"
    )


def json_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each JSON payload and whether its structure is supported."""
    parsed = payloads.parse_payload_entries(
        _read_fetches_for_parser(spark, data_dir, "json")
    ).where("status = 'ok'")
    return parsed.selectExpr("payload_id", "entries IS NOT NULL AS usable", "entries")


def html_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entries from each HTML feed's pages using that feed's pattern chain."""
    return payloads.explode_entries(
        _read_fetches_for_parser(spark, data_dir, "html"), "pos"
    )


def socket_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entries from the host line in the initial messages of each WebSocket payload."""
    return payloads.explode_entries(
        _read_fetches_for_parser(spark, data_dir, "ws"), "pos"
    )


def address_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the domain from each line of the address feeds. Lines without ``@`` are counted in ``bad_lines``."""
    lines = pin(
        payloads.parse_address_lines(
            _read_fetches_for_parser(spark, data_dir, "custom")
        )
    )
    counts_by_feed = lines.groupBy("feed_id").agg(
        *exprs("count(*) AS lines", "count_if(entry IS NULL) AS lines_without_at")
    )
    save_table(
        counts_by_feed, Folder.for_job(spark, "addresses", out_dir) / "bad_lines"
    )
    return lines.drop("feed_id")


def hash_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each SHA-1 value per hash feed. Payloads with no hashes are written to ``payloads_without_hashes``."""
    hashes = pin(
        payloads.extract_hashes(_read_fetches_for_parser(spark, data_dir, "sha1"))
    )
    payloads_without_hashes = hashes.where("size(hashes) = 0").drop("hashes")
    save_table(
        payloads_without_hashes,
        Folder.for_job(spark, "hashes", out_dir) / "payloads_without_hashes",
    )
    feed_hashes = hashes.selectExpr("feed_id", "explode(hashes) AS sha1")
    return feed_hashes.groupBy("feed_id", "sha1").agg(*exprs("count(*) AS occurrences"))


def _domain_column(text: str, feeds: Feeds) -> str:
    return extract_csv_column(text, "domain")


def registered_parser_entries(
    spark: SparkSession,
    data_dir: str,
    feed_type: str = "csv",
    parser: Parser = _domain_column,
) -> DataFrame:
    """Extract entries from ``feed_type`` feeds with a job-specific parser. Defaults to the CSV ``domain`` column."""
    fetches = Fetches.read(
        TableReader(spark, data_dir),
        lambda feeds: feeds.register(feed_type, parser).of_type(feed_type),
    )
    return payloads.explode_entries(fetches, "line_no")


def suffix_rules_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the public suffix file into rules and their types."""
    return parse_rules(TableReader(spark, data_dir)["suffix_rules"])


def entry_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct entry with its normalised form and the host validation check it fails, if any."""
    return payloads.validate_entries(
        *read_with_suffixes(TableReader(spark, data_dir), Feeds.known)
    )


def payload_hosts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the valid hosts in each payload. Payloads with none are written to ``payloads_without_hosts``."""
    harvest = Harvest.read(TableReader(spark, data_dir))
    folder = Folder.for_job(spark, "hosts", out_dir) / "payloads_without_hosts"
    hosts, _ = run_concurrently(
        harvest.payload_hosts,
        lambda: save_table(harvest.payloads_without_hosts(), folder),
    )
    return hosts


def page_host_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hosts and their prevalence from crawled non-feed pages, as candidates for maintainer review."""
    tables = TableReader(spark, data_dir)
    return payloads.extract_page_hosts(
        ensure_parallelism(tables["pages"]), SuffixRules.load(tables["suffix_rules"])
    )
