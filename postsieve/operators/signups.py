"""Screen sign-ups against a release and build reports from the verdicts.

Sign-ups are the largest table and can be heavily skewed by host or site. They are therefore pruned to the
required columns before deduplication, aggregated before any window function, and joined to lists only
through ``lookup_skewed``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.encodings import idna_host
from postsieve.functions.hosts import extract_email_host, extract_email_local_part
from postsieve.functions.sql import exprs
from postsieve.functions.times import timestamp_literal, utc_day
from postsieve.scale.joins import JoinSide, lookup, lookup_skewed, union_all
from postsieve.scale.ordering import top_n_per_group
from postsieve.scale.stages import pin, run_concurrently
from postsieve.sources.releases import Release

VERDICTS = ("malformed", "throwaway", "grey", "unlisted")
_REAL_ADDRESS_VERDICTS = "('grey', 'unlisted')"
_SIGNUP_ORDER = "struct(signed_up_at, signup_id)"


def with_host(signups: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and the email ``host``, which is null if the address is malformed."""
    # Emitting the host from a generator evaluates it once. As a plain column, Spark would re-evaluate it
    # in every pushed-down filter and join condition.
    return signups.selectExpr(
        *columns, f"explode(array({extract_email_host('email')})) AS host"
    )


def deduplicate_signups(signups: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``signup_id``, with the given columns and the ``host``."""
    return with_host(signups, "signup_id", *columns).distinct()


def join_on_host(
    signups: DataFrame, lookup_table: DataFrame | JoinSide, how: str = "left"
) -> DataFrame:
    """Join sign-ups to a lookup table on ``host``, avoiding skew from popular providers."""
    return lookup_skewed(signups, lookup_table, "host", "signup_id", how)


def distinct_hosts(signups: DataFrame) -> DataFrame:
    return with_host(signups).where("host IS NOT NULL").distinct()


def count_signups_per_host(signups: DataFrame) -> DataFrame:
    """Count distinct ``signups`` per ``host``."""
    return (
        deduplicate_signups(signups)
        .where("host IS NOT NULL")
        .groupBy("host")
        .agg(F.expr("count(*) AS signups"))
    )


def with_signup_counts(hosts: DataFrame, signups: DataFrame) -> DataFrame:
    """Add a ``signups`` count to a table with few rows per ``host``.

    Only the sign-ups for those hosts are shuffled.
    """
    hosts = pin(hosts)
    matched_signups = join_on_host(
        with_host(signups, "signup_id"), hosts.select("host"), "left_semi"
    )
    counts = matched_signups.distinct().groupBy("host").count()
    return hosts.join(counts, "host", "left").selectExpr(
        *hosts.columns, "coalesce(count, 0) AS signups"
    )


def screen(signups: DataFrame, release: Release) -> DataFrame:
    """Add a ``verdict`` from ``VERDICTS`` for each row's ``host``. Subdomains of listed hosts do not match."""
    verdict_expr = (
        "if(host IS NULL, 'malformed', coalesce(verdict, 'unlisted')) AS verdict"
    )
    return join_on_host(signups, release.verdict_side).selectExpr(
        *signups.columns, verdict_expr
    )


def filter_throwaway(signups: DataFrame, release: Release) -> DataFrame:
    return join_on_host(signups, release.listed_side, "left_semi")


def screen_with_overrides(
    signups: DataFrame, release: Release, overrides: DataFrame
) -> DataFrame:
    """Screen sign-ups with the allow and grey lists overriding the published list; grey takes precedence."""
    verdict_expr = "CASE WHEN max(grey) THEN 'grey' WHEN max(allowed) THEN 'allowed' ELSE 'throwaway' END AS verdict"
    host_verdicts = (
        union_all(release.listed(), overrides)
        .groupBy("host")
        .agg(
            *exprs(
                verdict_expr,
                "count(listed) > 0 AND count_if(grey OR allowed) > 0 AS overridden",
            )
        )
    )
    return join_on_host(deduplicate_signups(signups), host_verdicts).selectExpr(
        "signup_id",
        "host",
        "if(host IS NULL, 'malformed', coalesce(verdict, 'unknown')) AS verdict",
        "coalesce(overridden, false) AS overridden",
    )


def hash_hosts(hosts: DataFrame) -> DataFrame:
    """Add the ``ascii_host`` and the ``sha1`` under which each ``host`` would be published."""
    return hosts.withColumn("ascii_host", idna_host("host")).selectExpr(
        "*", "sha1(ascii_host) AS sha1"
    )


def screen_hashed(signups: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return sign-ups whose host's ``sha1`` is in ``hashes``. Each distinct host is hashed once."""
    hashed_hosts = pin(hash_hosts(distinct_hosts(signups)).select("host", "sha1"))
    matched_hosts = hashed_hosts.where("sha1 IS NOT NULL").join(
        hashes, "sha1", "left_semi"
    )
    matched_signups = join_on_host(
        with_host(signups, "signup_id"), matched_hosts, "inner"
    )
    return matched_signups.select("signup_id", "host", "sha1").distinct()


def screen_as_of(
    signups: DataFrame, intervals: DataFrame, release_calendar: DataFrame
) -> DataFrame:
    """Screen each sign-up against the release active at the time; if unlisted, add its host's next listing time.

    Both as-of lookups are equi-joins: one on host for its few listing intervals, and one on day for the
    releases active at any point that day.
    """
    (latest_micros,) = release_calendar.where("replaced_at IS NULL").selectExpr(
        "unix_micros(released_at)"
    ).first() or [None]
    latest_ts = timestamp_literal(latest_micros)
    active_days_expr = f"sequence({utc_day('released_at')}, {utc_day('replaced_at')})"
    by_day = release_calendar.selectExpr(
        "released_at", f"explode({active_days_expr}) AS day"
    ).groupBy("day")
    by_host = intervals.groupBy("host")
    releases_by_day, intervals_by_host = run_concurrently(
        lambda: JoinSide.of(by_day.agg(F.expr("collect_list(released_at) AS of_day"))),
        lambda: JoinSide.of(
            by_host.agg(
                F.expr("collect_list(struct(listed_from, listed_until)) AS spells")
            )
        ),
    )
    active_release_expr = f"if(signed_up_at >= {latest_ts}, {latest_ts}, array_max(filter(of_day, t -> t <= signed_up_at)))"
    in_interval = "s.listed_from <= signed_up_at AND (s.listed_until IS NULL OR signed_up_at < s.listed_until)"
    signups_with_day = deduplicate_signups(signups, "signed_up_at").selectExpr(
        "*", f"{utc_day('signed_up_at')} AS day"
    )
    signups_with_releases = lookup(
        signups_with_day.where("host IS NOT NULL"), releases_by_day, "day"
    )
    return join_on_host(signups_with_releases, intervals_by_host).selectExpr(
        "signup_id",
        "host",
        f"{active_release_expr} AS released_at",
        f"coalesce(exists(spells, s -> {in_interval}), false) AS listed_then",
        "if(listed_then, NULL, array_min(filter(spells.listed_from, t -> t > signed_up_at))) AS caught_at",
    )


def compute_daily_quality(signups: DataFrame, release: Release) -> DataFrame:
    """Count verdicts per site and UTC day."""
    screened = screen(
        deduplicate_signups(signups, "site_id", f"{utc_day('signed_up_at')} AS day"),
        release,
    )
    return screened.groupBy("site_id", "day").agg(
        *exprs(
            "count(*) AS signups",
            *(f"count_if(verdict = '{verdict}') AS {verdict}" for verdict in VERDICTS),
            f"count_if(verdict IN {_REAL_ADDRESS_VERDICTS}) / count(*) AS real_share",
            "count_if(verdict = 'unlisted') / count(*) AS strict_real_share",
            "count(DISTINCT if(verdict = 'throwaway', host, NULL)) AS throwaway_hosts",
        )
    )


def get_account_hosts(signups: DataFrame) -> DataFrame:
    """Return one row per account, with its latest sign-up's ``host`` and its ``first_host``; both may be null."""
    return (
        with_host(
            signups.where("account_id IS NOT NULL"),
            "site_id",
            "account_id",
            f"{_SIGNUP_ORDER} AS turn",
        )
        .groupBy("site_id", "account_id")
        .agg(*exprs("max_by(host, turn) AS host", "min_by(host, turn) AS first_host"))
    )


def compute_account_quality(signups: DataFrame, release: Release) -> DataFrame:
    """Count, per site, the accounts that currently have a real address and those that switched to a throwaway."""
    accounts = lookup_skewed(
        get_account_hosts(signups), release.listed_side, "host", "account_id"
    )
    return (
        lookup_skewed(
            accounts,
            release.listed_side.renamed("first_host", "first_listed"),
            "first_host",
            "account_id",
        )
        .groupBy("site_id")
        .agg(
            *exprs(
                "count(*) AS accounts",
                "count(host) - count(listed) AS real_accounts",
                "count(listed) AS throwaway_accounts",
                "count_if(listed AND first_host IS NOT NULL AND first_listed IS NULL) AS switched",
            )
        )
        .selectExpr("*", "real_accounts / accounts AS real_share")
    )


def block_flags(accounts: DataFrame, release: Release) -> DataFrame:
    """Add a ``blocked`` flag indicating whether each account's ``host`` is listed in the release."""
    flagged = lookup_skewed(accounts, release.listed(), "host", "account_id")
    return flagged.selectExpr(*accounts.columns, "listed IS NOT NULL AS blocked")


def find_changed_accounts(
    stored_flags: DataFrame, accounts: DataFrame, release: Release
) -> DataFrame:
    """Return new accounts and those whose ``host`` or ``blocked`` flag has changed, with ``was_blocked``.

    A stored account with no remaining sign-up records keeps its host.
    """
    join_keys = ["site_id", "account_id"]
    joined = accounts.selectExpr(*join_keys, "struct(host) AS now").join(
        stored_flags.selectExpr(*join_keys, "struct(host, blocked) AS stored"),
        join_keys,
        "full",
    )
    screened = block_flags(
        joined.selectExpr(
            *join_keys, "if(now IS NULL, stored.host, now.host) AS host", "stored"
        ),
        release,
    )
    changed = screened.where(
        "NOT (host <=> stored.host AND blocked <=> stored.blocked)"
    )
    return changed.selectExpr(
        *join_keys, "host", "blocked", "coalesce(stored.blocked, false) AS was_blocked"
    )


def compute_deliverability(
    signups: DataFrame, release: Release, mx_verdicts: DataFrame
) -> DataFrame:
    """Count sign-ups with unlisted hosts by site and MX verdict."""
    host_statuses = (
        union_all(release.listed(), mx_verdicts.select("host", "reason"))
        .groupBy("host")
        .agg(*exprs("max(listed) AS listed", "max(reason) AS reason"))
    )
    return (
        join_on_host(deduplicate_signups(signups, "site_id"), host_statuses)
        .where("host IS NOT NULL AND listed IS NULL")
        .groupBy("site_id", F.expr("coalesce(reason, 'not_looked_up') AS reason"))
        .agg(*exprs("count(*) AS signups", "count(DISTINCT host) AS hosts"))
        .selectExpr("*", "signups / sum(signups) OVER (PARTITION BY site_id) AS share")
    )


def select_clean_addresses(signups: DataFrame, release: Release) -> DataFrame:
    """Return each site's distinct, well-formed addresses whose host is not on any list."""
    addresses = with_host(signups, "signup_id", "site_id", "signed_up_at", "email")
    return (
        join_on_host(addresses, release.verdicts().select("host"), "left_anti")
        .where("host IS NOT NULL AND NOT startswith(ltrim(email), '@')")
        .groupBy(
            "site_id",
            F.expr(
                f"concat(trim({extract_email_local_part('email')}), '@', host) AS address"
            ),
        )
        .agg(
            *exprs(
                "min(signed_up_at) AS first_signed_up_at",
                "count(DISTINCT signup_id) AS signups",
            )
        )
    )


def rank_throwaway_hosts(
    signups: DataFrame, release: Release, top_n: int = 5
) -> DataFrame:
    """Return each site's ``top_n`` most used throwaway hosts, with their share of its throwaway sign-ups."""
    host_counts = pin(
        filter_throwaway(
            with_host(signups, "signup_id", "site_id", "account_id"), release
        )
        .distinct()
        .groupBy("site_id", "host")
        .agg(*exprs("count(*) AS signups", "count(DISTINCT account_id) AS accounts"))
    )
    site_totals = host_counts.groupBy("site_id").agg(F.expr("sum(signups) AS total"))
    return (
        top_n_per_group(host_counts, ["site_id"], "signups DESC, host", top_n)
        .join(site_totals, "site_id")
        .selectExpr(
            "site_id", "rank", "host", "signups", "accounts", "signups / total AS share"
        )
    )


def build_address_sketches(signups: DataFrame, release: Release) -> DataFrame:
    """Compute the exact sign-up count and a HyperLogLog ``sketch`` of addresses per UTC day and verdict.

    A sketch has 2**14 registers: at most 16 KiB, with a standard error of 0.8 percent.
    """
    hashed_addresses = with_host(
        signups, "signup_id", "email", f"{utc_day('signed_up_at')} AS day"
    ).selectExpr(
        "signup_id",
        "day",
        "host",
        f"xxhash64({extract_email_local_part('email')}, host) AS address",
    )
    return (
        screen(hashed_addresses, release)
        .where("verdict != 'malformed'")
        .drop("host")
        .distinct()
        .groupBy("day", "verdict")
        .agg(*exprs("count(*) AS signups", "hll_sketch_agg(address, 14) AS sketch"))
    )


def estimate_distinct_addresses(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct addresses per day and over a trailing ``window_days`` window, using only the sketches."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"), "verdict")
        .agg(
            *exprs(
                "max(if(age = 0, signups, NULL)) AS signups",
                "max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS addresses",
                f"hll_sketch_estimate(hll_union_agg(sketch)) AS addresses_{window_days}d",
            )
        )
        .where("signups IS NOT NULL")
    )
