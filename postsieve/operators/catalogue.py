"""Catalogue of regular mail services: extract hosts, apply edits and find conflicts with the published lists."""

from pyspark.sql import DataFrame

from postsieve.functions.sql import EMPTY_STRING_ARRAY, exprs, is_in
from postsieve.functions.text import split_lines, strip
from postsieve.scale.joins import lookup, union_all
from postsieve.sources.releases import Release

# Allowed service types and sign-up verification methods.
SERVICE_TYPES = ("free", "paid", "forwarding")
VERIFICATIONS = ("none", "email", "mobile", "payment", "other")
# Validation errors for the two scalar fields of a service or edit. An empty string is treated as unset.
VALUE_ERRORS_EXPR = f"""array_compact(array(
    if(NOT {is_in("service_type", ("", *SERVICE_TYPES))}, 'unknown_type', NULL),
    if(NOT {is_in("signup_verification", ("", *VERIFICATIONS))}, 'unknown_verification', NULL)))"""

CATALOGUE_COLUMNS = [
    "service",
    "hosts",
    "mx_hosts",
    "service_type",
    "signup_verification",
    "edits",
]
_VERSION_TYPE = "struct<edited_at: timestamp, edit_id: bigint>"
# A catalogue row, plus the version of the edit that set each scalar field, so a late-arriving edit cannot overwrite it.
ENTRY_SCHEMA = (
    "service string, hosts array<string>, mx_hosts array<string>, service_type string, signup_verification string, "
    f"edits bigint, service_type_stamp {_VERSION_TYPE}, signup_verification_stamp {_VERSION_TYPE}"
)
_SCALAR_FIELDS = {"service_type": SERVICE_TYPES, "signup_verification": VERIFICATIONS}
_VERSIONED_VALUE_TYPE = f"struct<stamp: {_VERSION_TYPE}, value: string>"
FLAT_ENTRY_SCHEMA = (
    "service string, field string, name string, copies bigint, edits bigint, "
    f"service_type {_VERSIONED_VALUE_TYPE}, signup_verification {_VERSIONED_VALUE_TYPE}"
)


def service_hosts(services: DataFrame) -> DataFrame:
    """Return one row per service and distinct lower-cased email domain, as ``host``."""
    return _explode_distinct_names(services, "hosts", "host")


def service_servers(services: DataFrame) -> DataFrame:
    """Return one row per service and distinct lower-cased mail ``server``."""
    return _explode_distinct_names(services, "mx_hosts", "server")


def _explode_distinct_names(
    services: DataFrame, array_col: str, output_col: str
) -> DataFrame:
    distinct_names = (
        f"array_distinct(transform(array_compact({array_col}), name -> lower(name)))"
    )
    return services.selectExpr(
        "* EXCEPT (hosts, mx_hosts)", f"explode({distinct_names}) AS {output_col}"
    )


def find_list_conflicts(services: DataFrame, release: Release) -> DataFrame:
    """Find provider hosts ``listed`` as throwaway, or with no verdict and no sign-up verification (``grey_candidate``)."""
    published = (
        union_all(release.verdicts(), release.claims())
        .groupBy("host")
        .agg(
            *exprs("max(verdict) AS verdict", "sort_array(collect_set(src)) AS sources")
        )
    )
    finding = """CASE
        WHEN verdict = 'throwaway' THEN 'listed'
        WHEN verdict IS NULL AND signup_verification = 'none' THEN 'grey_candidate' END"""
    return (
        lookup(service_hosts(services), published, "host")
        .selectExpr(
            "service",
            "host",
            f"{finding} AS finding",
            f"coalesce(sources, {EMPTY_STRING_ARRAY}) AS sources",
        )
        .where("finding IS NOT NULL")
    )


def validate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits and add a rejection ``reason``, which is null for valid edits."""
    return edits.distinct().selectExpr("*", f"get({VALUE_ERRORS_EXPR}, 0) AS reason")


def services_to_entries(services: DataFrame) -> DataFrame:
    """Convert services to baseline ``ENTRY_SCHEMA`` rows with no edits applied."""
    return services.selectExpr(
        "service",
        f"sort_array({_compact_array('hosts')}) AS hosts",
        f"sort_array({_compact_array('mx_hosts')}) AS mx_hosts",
        *_SCALAR_FIELDS,
        "0L AS edits",
        *(f"CAST(NULL AS {_VERSION_TYPE}) AS {name}_stamp" for name in _SCALAR_FIELDS),
    )


def edits_to_entries(validated_edits: DataFrame) -> DataFrame:
    """Convert each accepted edit to an ``ENTRY_SCHEMA`` row holding its changes to the service."""
    parsed_hosts = f"array_remove(transform({split_lines('host_lines')}, line -> {strip('line')}), '')"
    return validated_edits.where("reason IS NULL").selectExpr(
        "service",
        f"concat({_compact_array('hosts')}, {_compact_array(parsed_hosts)}) AS hosts",
        f"{_compact_array('mx_hosts')} AS mx_hosts",
        *(f"nullif({name}, '') AS {name}" for name in _SCALAR_FIELDS),
        "1L AS edits",
        *(
            f"if({name} != '', struct(edited_at, edit_id), NULL) AS {name}_stamp"
            for name in _SCALAR_FIELDS
        ),
    )


def _compact_array(array: str) -> str:
    return f"coalesce(array_compact({array}), {EMPTY_STRING_ARRAY})"


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per service, as if its edits had been applied sequentially in version order.

    Host names are unioned, and each scalar field comes from the latest edit that set it. Duplicate names are
    kept only for a service with a single entry. Merging is associative and commutative, so entries can be
    merged in arbitrary batches, and a heavily edited service is pre-aggregated like any other.
    """
    return assemble_entries(flatten_entries(entries))


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Flatten each service to ``FLAT_ENTRY_SCHEMA``: a row per distinct name, plus an "entry" row for other fields."""
    rows_expr = """concat(
        array(struct('entry' AS field, string(NULL) AS name)),
        transform(hosts, name -> struct('hosts' AS field, name AS name)),
        transform(mx_hosts, name -> struct('mx_hosts' AS field, name AS name)))"""
    versioned = {
        name: f"struct({name}_stamp AS stamp, {name} AS value)"
        for name in _SCALAR_FIELDS
    }
    return (
        entries.selectExpr("* EXCEPT (hosts, mx_hosts)", f"inline({rows_expr})")
        .groupBy("service", "field", "name")
        .agg(
            *exprs(
                "count(*) AS copies",
                "sum(edits) AS edits",
                *(f"max({v}) AS {k}" for k, v in versioned.items()),
            )
        )
    )


def assemble_entries(flat_entries: DataFrame) -> DataFrame:
    """Rebuild each service's entry in one aggregation. A service may have many "entry" rows, but only one per name."""

    def names_expr(field: str) -> str:
        return f"flatten(transform({field}, n -> array_repeat(n.name, if(entries = 1, int(n.copies), 1)))) AS {field}"

    return (
        flat_entries.groupBy("service")
        .agg(
            *exprs(
                "sum(copies) FILTER (WHERE field = 'entry') AS entries",
                "sum(edits) FILTER (WHERE field = 'entry') AS edits",
                "sort_array(collect_list(struct(name, copies)) FILTER (WHERE field = 'hosts')) AS hosts",
                "sort_array(collect_list(struct(name, copies)) FILTER (WHERE field = 'mx_hosts')) AS mx_hosts",
                *(f"max({name}) AS {name}" for name in _SCALAR_FIELDS),
            )
        )
        .selectExpr(
            "service",
            names_expr("hosts"),
            names_expr("mx_hosts"),
            *(f"{name}.value AS {name}" for name in _SCALAR_FIELDS),
            "edits",
            *(f"{name}.stamp AS {name}_stamp" for name in _SCALAR_FIELDS),
        )
    )
