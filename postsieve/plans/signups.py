"""Jobs that apply the lists to email addresses from website sign-ups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postsieve.functions.times import is_on_days
from postsieve.operators import dns, releases, signup_hosts, signups
from postsieve.operators.harvest import Harvest
from postsieve.scale.bloom import build_filter, probe_filter
from postsieve.scale.stages import pin_measured, run_concurrently
from postsieve.sources.feeds import Feeds
from postsieve.sources.releases import Release
from postsieve.sources.suffixes import SuffixRules
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.storage.tables import DailyTable, KeyedTable, save_table

DAILY_QUALITY_SCHEMA = (
    "site_id bigint, day date, signups bigint, malformed bigint, throwaway bigint, grey bigint, unlisted bigint, "
    "real_share double, strict_real_share double, throwaway_hosts bigint"
)
BLOCK_FLAG_SCHEMA = "site_id bigint, account_id bigint, host string, blocked boolean"


def signup_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each sign-up's verdict to ``screened``, and copy malformed addresses to ``quarantine``."""
    tables = TableReader(spark, data_dir)
    out = Folder.for_job(spark, "screen", out_dir)
    parsed_signups = signups.with_host(
        tables["signups"], "signup_id", "site_id", "email"
    ).selectExpr(
        "signup_id",
        "site_id",
        "host",
        "if(host IS NULL, email, NULL) AS malformed_email",
    )
    screened = save_table(
        signups.screen(parsed_signups.distinct(), Release.read(tables)),
        out / "screened",
    )
    malformed = screened.where("host IS NULL").selectExpr(
        "signup_id", "site_id", "malformed_email AS email"
    )
    save_table(malformed, out / "quarantine")
    return screened.drop("malformed_email")


def signup_screen_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen sign-ups against the hash list only. This also catches hosts that no feed provides in plaintext."""
    tables = TableReader(spark, data_dir)
    return signups.screen_hashed(tables["signups"], Release.read(tables).hashes())


def signup_screen_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen sign-ups with allowlist and greylist changes applied immediately, without waiting for the next release."""
    tables = TableReader(spark, data_dir)
    release, harvest = run_concurrently(
        lambda: Release.read(tables), lambda: Harvest.read(tables, Feeds.overriding)
    )
    return signups.screen_with_overrides(
        tables["signups"], release, harvest.overrides()
    )


def signup_screen_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each sign-up against the list as of its sign-up time, and report the detection lag for missed hosts."""
    tables = TableReader(spark, data_dir)
    calendar = releases.build_release_calendar(tables["published_lines"])
    intervals = releases.compute_listing_intervals(tables["published_lines"], calendar)
    return signups.screen_as_of(tables["signups"], intervals, calendar)


def signup_quality_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date | str] = (),
) -> DataFrame:
    """Write the share of real addresses per site and day to ``daily``. If ``days`` is set, recompute only those."""
    tables = TableReader(spark, data_dir)
    days = [date.fromisoformat(str(day)) for day in days]
    selected_signups = (
        tables["signups"].where(is_on_days("signed_up_at", days))
        if days
        else tables["signups"]
    )
    report = DailyTable(
        Folder.for_job(spark, "quality", out_dir) / "daily", DAILY_QUALITY_SCHEMA
    )
    report.replace_days(
        signups.compute_daily_quality(selected_signups, Release.read(tables)), days
    )
    return report.read()


def account_real_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account quality metrics per site, classifying each account by its latest address."""
    tables = TableReader(spark, data_dir)
    return signups.compute_account_quality(tables["signups"], Release.read(tables))


def account_rescreen_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert ``block_flags`` from the sign-ups and the current release, and return the flags that changed.

    If no flags are stored yet, they are initialised from the previous release. New accounts start unblocked.
    """
    tables = TableReader(spark, data_dir)
    release = Release.read(tables)
    folder = Folder.for_job(spark, "accounts", out_dir) / "block_flags"
    flags = KeyedTable(folder, BLOCK_FLAG_SCHEMA, ["account_id", "site_id"])
    accounts = signups.get_account_hosts(tables["signups"])
    if flags.versions.latest() is None:
        flags.upsert(
            signups.block_flags(accounts, release.previous(tables["published_lines"]))
        )
        accounts = flags.read()
    changes, metrics = pin_measured(
        signups.find_changed_accounts(flags.read(), accounts, release),
        accounts="count(*)",
    )
    if metrics["accounts"]:
        flags.upsert(changes)
    flag_changes = changes.where("blocked != was_blocked")
    return flag_changes.selectExpr(
        "site_id", "account_id", "host", "if(blocked, 'block', 'unblock') AS action"
    )


def signup_deliverability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's accepted addresses that would bounce, broken down by their domain's MX verdict."""
    tables = TableReader(spark, data_dir)
    release, verdicts = run_concurrently(
        lambda: Release.read(tables), lambda: dns.mx_verdicts(tables["dns_lookups"])
    )
    return signups.compute_deliverability(tables["signups"], release, verdicts)


def signup_provider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sign-up domain to a mail provider in the service catalogue."""
    tables = TableReader(spark, data_dir)
    routes = dns.build_mail_routes(dns.get_latest_answers(tables["dns_lookups"]))
    return signup_hosts.attribute_providers(
        tables["signups"], tables["services"], routes
    )


def clean_address_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each site's well-formed, unlisted addresses to ``addresses`` as JSON Lines."""
    tables = TableReader(spark, data_dir)
    addresses = signups.select_clean_addresses(tables["signups"], Release.read(tables))
    return save_table(
        addresses, Folder.for_job(spark, "export", out_dir) / "addresses", "json"
    )


def site_top_throwaway_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top five throwaway hosts by sign-up count, with their shares."""
    tables = TableReader(spark, data_dir)
    return signups.rank_throwaway_hosts(tables["signups"], Release.read(tables))


def host_suffix_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-up domain with its public suffix and registrable domain."""
    tables = TableReader(spark, data_dir)
    return SuffixRules.load(tables["suffix_rules"]).split(
        signups.distinct_hosts(tables["signups"])
    )


def host_idna_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-up domain's IDNA (ASCII) form and the SHA-1 used as its lookup key in the hash list."""
    return signups.hash_hosts(
        signups.distinct_hosts(TableReader(spark, data_dir)["signups"])
    )


def hash_list_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve hash-only list entries to known domain names where possible, so that they can be reviewed."""
    tables = TableReader(spark, data_dir)
    host_sources = (tables[name] for name in ("signups", "dns_lookups", "services"))
    return signup_hosts.resolve_hashes(Release.read(tables), *host_sources)


def signup_subdomain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted sign-up domains with a listed parent domain, which exact matching misses."""
    tables = TableReader(spark, data_dir)
    release, suffixes = run_concurrently(
        lambda: Release.read(tables), lambda: SuffixRules.load(tables["suffix_rules"])
    )
    return signup_hosts.find_subdomain_matches(tables["signups"], release, suffixes)


def lookalike_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sign-up domains within one edit of a provider domain, for typo suggestions or typosquatting detection."""
    tables = TableReader(spark, data_dir)
    return signup_hosts.find_lookalikes(
        tables["signups"], tables["services"], Release.read(tables)
    )


def heavy_unlisted_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown domains with many sign-ups, which are the largest gaps in list coverage."""
    tables = TableReader(spark, data_dir)
    return signup_hosts.find_frequent_unknown_hosts(
        tables["signups"], tables["services"], Release.read(tables)
    )


def list_membership_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom ``filter`` of the list, and pre-screen the sign-up domains using only the stored filter."""
    tables = TableReader(spark, data_dir)
    folder = Folder.for_job(spark, "membership", out_dir) / "filter"
    stored_filter = save_table(
        build_filter(Release.read(tables).listed(), "host"), folder
    )
    return probe_filter(
        signups.count_signups_per_host(tables["signups"]),
        "host",
        stored_filter,
        "maybe_listed",
    )


def address_counts_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily ``sketches`` and use them to estimate distinct address counts per verdict, by day and week."""
    tables = TableReader(spark, data_dir)
    sketches = signups.build_address_sketches(tables["signups"], Release.read(tables))
    stored_sketches = save_table(
        sketches, Folder.for_job(spark, "address-counts", out_dir) / "sketches"
    )
    return signups.estimate_distinct_addresses(stored_sketches)
