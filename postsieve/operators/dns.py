"""Determine whether domains can receive mail from a log of DNS lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.hosts import normalise_dns_name
from postsieve.functions.ipv4 import is_public_ipv4
from postsieve.functions.sql import EMPTY_STRING_ARRAY, is_in
from postsieve.scale.joins import lookup

# MX targets that mean a domain accepts no mail. The null MX record "." normalises to "".
NULL_SERVERS = ("", "localhost")
# Reserved documentation domains, which are allowlisted and never have a mail server.
DOCUMENTATION_DOMAINS = ("example.com", "example.org", "example.net")

ANSWER_SCHEMA = "name string, rdtype string, looked_up_at timestamp, lookup_id bigint, status string, records array<string>"


def with_normalised_names(lookups: DataFrame) -> DataFrame:
    return lookups.withColumn("name", F.expr(normalise_dns_name("name")))


def get_latest_answers(lookups: DataFrame) -> DataFrame:
    """Return the latest lookup per normalised name and record type, including failures, in ``ANSWER_SCHEMA``."""
    latest_expr = "max_by(struct(looked_up_at, lookup_id, status, records), struct(looked_up_at, lookup_id)) AS latest"
    answers = (
        with_normalised_names(lookups)
        .groupBy("name", "rdtype")
        .agg(F.expr(latest_expr))
    )
    return answers.selectExpr("name", "rdtype", "latest.*")


def _distinct_records(records: str = "records") -> str:
    return f"coalesce(if(status = 'ok', array_distinct(array_compact({records})), NULL), {EMPTY_STRING_ARRAY})"


def address_checks(answers: DataFrame) -> DataFrame:
    """Return each ``name`` with an A answer, flagged ``usable`` if it has addresses and all of them are public."""
    return (
        answers.where("rdtype = 'A'")
        .selectExpr("name", f"{_distinct_records()} AS records")
        .selectExpr(
            "*",
            "size(records) AS addresses",
            f"size(filter(records, ip -> NOT {is_public_ipv4('ip')})) AS non_public",
        )
        .selectExpr("*", "addresses > 0 AND non_public = 0 AS usable")
    )


def build_mail_routes(answers: DataFrame) -> DataFrame:
    """Return each ``host`` with an MX answer, its ``servers`` and the ``targets`` whose addresses must be checked.

    ``refusal`` holds the reason when the MX answer alone invalidates the host, which then has no targets.
    An empty MX answer falls back to the host's own address, but a failed MX lookup does not.
    """
    servers_expr = _distinct_records(
        f"transform(records, record -> {normalise_dns_name('record')})"
    )
    refusal_expr = f"""CASE
        WHEN status != 'ok' THEN 'mx_error'
        WHEN exists(servers, server -> {is_in("server", NULL_SERVERS)}) THEN 'null_mx' END"""
    targets_expr = f"""CASE
        WHEN refusal IS NOT NULL THEN {EMPTY_STRING_ARRAY}
        WHEN size(servers) = 0 THEN array(host)
        ELSE servers END"""
    return (
        answers.where("rdtype = 'MX'")
        .selectExpr(
            "name AS host",
            "looked_up_at AS checked_at",
            "status",
            f"sort_array({servers_expr}) AS servers",
        )
        .selectExpr("* EXCEPT (status)", f"{refusal_expr} AS refusal")
        .selectExpr("*", f"{targets_expr} AS targets")
    )


def validate_routes(routes: DataFrame, checks: DataFrame) -> DataFrame:
    """Return a ``valid`` flag and ``reason`` per route. A route is valid if at least one target is usable."""
    usable_targets = checks.where("usable").selectExpr("name AS target", "usable")
    reason_expr = """CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN size(servers) = 0 THEN if(valid, 'own_address', 'no_address')
        ELSE if(valid, 'mx_ok', 'mx_unreachable') END"""
    return (
        lookup(
            routes.selectExpr("* EXCEPT (targets)", "explode_outer(targets) AS target"),
            usable_targets,
            "target",
        )
        .groupBy("host", "servers", "refusal", "checked_at")
        .agg(F.expr("count(usable) > 0 AS valid"))
        .selectExpr(
            "host", "servers", f"{reason_expr} AS reason", "valid", "checked_at"
        )
    )


def mx_verdicts(lookups: DataFrame) -> DataFrame:
    """Return one validation result per host with an MX lookup in the log; see ``validate_routes``."""
    answers = get_latest_answers(lookups)
    return validate_routes(build_mail_routes(answers), address_checks(answers))


def with_mx_status(hosts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``has_mx`` (false for hosts never looked up) and ``reason``. Assumes the input is not skewed by host."""
    return hosts.join(
        verdicts.select("host", "reason", "valid"), "host", "left"
    ).selectExpr(
        *hosts.columns,
        "coalesce(valid, false) AS has_mx",
        "coalesce(reason, 'not_looked_up') AS reason",
    )


def find_overrides_without_mx(
    overrides: DataFrame, verdicts: DataFrame, keep_grey: bool = False
) -> DataFrame:
    """Return allowlisted and greylisted hosts that cannot receive mail. ``keep_grey`` ignores the greylist."""
    candidates = overrides.where("allowed" if keep_grey else "allowed OR grey")
    candidates = candidates.where(f"NOT {is_in('host', DOCUMENTATION_DOMAINS)}").select(
        "host", "allowed", "grey"
    )
    return with_mx_status(candidates, verdicts).where("NOT has_mx").drop("has_mx")
