"""Parse and validate manually maintained files: catalogue documents and host lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.functions import json_values as js
from postsieve.functions.hosts import is_valid_curated_name
from postsieve.functions.parsers import line_entries
from postsieve.functions.sql import exprs, is_in
from postsieve.functions.text import split_lines
from postsieve.operators.catalogue import (
    SERVICE_TYPES,
    VALUE_ERRORS_EXPR,
    VERIFICATIONS,
)
from postsieve.operators.payloads import IS_UNREADABLE, decode
from postsieve.scale.joins import lookup, union_all
from postsieve.scale.stages import pin
from postsieve.sources.feeds import Feeds
from postsieve.sources.fetches import Fetches
from postsieve.sources.json_objects import NoJsonObject, read_members
from postsieve.storage.folders import Folder

SERVICE_SCHEMA = (
    "file_id bigint, service string, hosts array<string>, mx_hosts array<string>, service_type string, "
    "signup_verification string"
)
_FIELDS = ("hosts", "mx_hosts", "type", "signup_verification")


def hand_kept(feeds: Feeds) -> Feeds:
    """Return the feeds whose payloads are manually maintained host lists."""
    return feeds.of_type(
        "file", "whitelist", "whitelist_file", "greylist", "greylist_file"
    )


def parse_document_members(files: DataFrame) -> DataFrame:
    """Parse each catalogue file into one row per ``service``, with its ``place`` and the JSON values of its fields.

    A duplicate service keeps its first position and its last value. A file without services produces one row with
    a null service, plus a ``file_error`` and its ``rejected_body`` if it is not a JSON object.
    """
    file_error = f"""CASE
        WHEN document IS NULL THEN 'bad_json'
        WHEN NOT {js.is_object("document")} THEN 'not_object' END"""
    rejected_body = "if(file_error IS NULL, NULL, body) AS rejected_body"
    return _with_fields(
        files.selectExpr("file_id", "body", f"{js.parse('body')} AS document")
        .selectExpr(
            "file_id",
            "body",
            f"{file_error} AS file_error",
            f"{js.members('document')} AS members",
        )
        .selectExpr("file_id", "file_error", rejected_body, "posexplode_outer(members)")
        .groupBy("file_id", "file_error", "rejected_body", F.expr("col.key AS service"))
        .agg(*exprs("min(pos) AS place", "max_by(col.value, pos) AS value"))
    )


def _with_fields(services: DataFrame) -> DataFrame:
    return services.selectExpr(
        "* EXCEPT (value)", f"{js.members('value')} AS members"
    ).selectExpr(
        "* EXCEPT (members)",
        "members IS NOT NULL AS is_object",
        *(f"{js.member('members', field)} AS {field}" for field in _FIELDS),
    )


def parse_services(members: DataFrame) -> DataFrame:
    """Convert the services from ``parse_document_members`` to ``SERVICE_SCHEMA``. Wrongly typed fields become null."""
    return (
        members.where("is_object")
        .selectExpr(
            "file_id",
            "service",
            f"{js.as_string_array('hosts')} AS hosts",
            f"{js.as_string_array('mx_hosts')} AS mx_hosts",
            f"{js.as_string('type')} AS service_type",
            f"{js.as_string('signup_verification')} AS signup_verification",
        )
        .to(StructType.fromDDL(SERVICE_SCHEMA))
    )


def catalogue_errors(members: DataFrame) -> DataFrame:
    """Return one row per ``error`` in ``parse_document_members`` output; ``field`` and ``pos`` locate an array element.

    A malformed service gets a single structural error, and validation stops at the malformed part.
    """
    # Each window partition is bounded by the elements of one document, which already fit in a single input row.
    occurrence = (
        "row_number() OVER (PARTITION BY file_id, field, element ORDER BY place, pos)"
    )
    error = f"coalesce(error, if({occurrence} > 1, 'duplicate', NULL)) AS error"
    return (
        _validate_members(members)
        .selectExpr("file_id", "service", error, "field", "pos")
        .where("error IS NOT NULL")
    )


def validate_catalogue_file(file: Folder) -> DataFrame:
    """Run the ``catalogue_errors`` checks on a file of any size, reporting invalid string elements as ``host``."""
    try:
        members = read_members(file)
    except NoJsonObject as exc:
        null_columns = "string(NULL) AS field, int(NULL) AS pos, string(NULL) AS host"
        return file.spark.sql(
            f"SELECT string(NULL) AS service, '{exc.flaw}' AS error, {null_columns}"
        )
    null_file_columns = "NULL AS file_id", "string(NULL) AS file_error"
    services = members.selectExpr(
        *null_file_columns, "name AS service", "place", f"{js.parse('value')} AS value"
    )
    findings = pin(_validate_members(_with_fields(services)).drop("file_id"))
    agg_exprs = exprs("min(struct(place, pos)) AS first", "count(*) AS uses")
    duplicates = (
        findings.where("error IS NULL")
        .groupBy("field", "element")
        .agg(*agg_exprs)
        .where("uses > 1")
    )
    error = (
        "coalesce(error, if(struct(place, pos) > first, 'duplicate', NULL)) AS error"
    )
    return (
        lookup(findings, duplicates, ["element", "field"])
        .selectExpr(
            "service", error, "field", "pos", f"{js.as_string('element')} AS host"
        )
        .where("error IS NOT NULL")
    )


def flag_new_errors(errors: DataFrame, baseline_errors: DataFrame) -> DataFrame:
    """Flag ``validate_catalogue_file`` errors absent from the baseline as ``introduced``, ignoring position changes."""
    error_key = "to_json(struct(service, error, field, host)) AS fault"
    known_errors = baseline_errors.selectExpr(error_key, "true AS known").distinct()
    joined = lookup(errors.selectExpr("*", error_key), known_errors, "fault")
    return joined.selectExpr(*errors.columns, "known IS NULL AS introduced")


def _validate_members(members: DataFrame) -> DataFrame:
    """Return service-level errors and each validated ``element`` with its error, if any. Does not detect duplicates."""
    shape_error = f"""CASE
        WHEN service IS NULL THEN file_error
        WHEN NOT is_object THEN 'service_not_object'
        WHEN hosts IS NULL OR NOT {js.is_array("hosts")} THEN 'no_hosts'
        WHEN NOT {js.is_array("mx_hosts")} THEN 'mx_not_list' END"""

    def validate_value(field: str, allowed: tuple[str, ...], error: str) -> str:
        passes = f"shape_error IS NOT NULL OR {js.is_blank(field)} OR {is_in(js.as_string(field), allowed)}"
        return f"if({passes}, NULL, '{error}')"

    service_errors = f"""transform(
        array_compact(array(shape_error,
                            {validate_value("type", SERVICE_TYPES, "unknown_type")},
                            {validate_value("signup_verification", VERIFICATIONS, "unknown_verification")})),
        error -> struct(error AS error, string(NULL) AS field, int(NULL) AS pos, string(NULL) AS element))"""

    def validate_elements(field: str) -> str:
        name = js.as_string("element")
        error = f"CASE WHEN {name} IS NULL THEN 'not_string' WHEN NOT {is_valid_curated_name(name)} THEN 'bad_name' END"
        finding = f"struct({error} AS error, '{field}' AS field, n + 1 AS pos, element AS element)"
        elements = f"if({js.is_array('hosts')}, {js.elements(field)}, NULL)"
        return f"coalesce(transform({elements}, (element, n) -> {finding}), array())"

    findings = f"concat({service_errors}, {validate_elements('hosts')}, {validate_elements('mx_hosts')})"
    with_shape_error = members.selectExpr("*", f"{shape_error} AS shape_error")
    return with_shape_error.selectExpr(
        "file_id", "service", "place", f"inline({findings})"
    )


def validate_catalogue_table(services: DataFrame) -> DataFrame:
    """Run the ``catalogue_errors`` checks on a catalogue table, ordering services by name.

    Any number of services may share a host name, so its first occurrence is found by aggregation, not a window.
    """
    arrays = services.selectExpr(
        "service", "stack(2, 'hosts', hosts, 'mx_hosts', mx_hosts) AS (field, names)"
    )
    names = arrays.selectExpr("service", "field", "posexplode(names) AS (index, name)")
    name_stats = names.groupBy("field", "name").agg(
        *exprs("min(struct(service, index)) AS first", "count(*) AS uses")
    )
    error = f"""CASE
        WHEN name IS NULL THEN 'not_string'
        WHEN NOT {is_valid_curated_name("name")} THEN 'bad_name'
        WHEN struct(service, index) > first THEN 'duplicate' END"""
    name_errors = lookup(
        names, name_stats.where("uses > 1"), ["field", "name"]
    ).selectExpr("service", f"{error} AS error", "field", "index + 1 AS pos")
    value_errors = services.selectExpr(
        "service", f"explode({VALUE_ERRORS_EXPR}) AS error"
    )
    return union_all(name_errors.where("error IS NOT NULL"), value_errors)


def host_file_errors(fetches: Fetches) -> DataFrame:
    """Return one row per ``error`` in host lists: a ``bad_name`` with its line, or the status of an unreadable file."""
    line_errors = f"""filter(
        transform({line_entries("text")}, (line, n) -> struct('bad_name' AS error, n + 1 AS line_no, line AS line)),
        found -> NOT {is_valid_curated_name("found.line")})"""
    read_error = (
        "array(struct(status AS error, int(NULL) AS line_no, string(NULL) AS line))"
    )
    errors = f"if({IS_UNREADABLE}, {read_error}, {line_errors})"
    file_errors = decode(fetches).selectExpr("payload_id", f"inline({errors})")
    if fetches.parts is None:
        return file_errors.distinct()
    return file_errors.union(
        _merge_part_errors(decode(Fetches(fetches.feeds, fetches.parts)), errors)
    ).distinct()


def _merge_part_errors(parts: DataFrame, errors: str) -> DataFrame:
    """Convert per-part line numbers to file line numbers. If a file has an unreadable part, report only that error."""
    keys = ["payload_id", "part_no"]
    file_window = "PARTITION BY payload_id"
    validated = pin(
        parts.selectExpr(
            *keys,
            "status",
            f"size({split_lines('text')}) - 1 AS lines",
            f"{errors} AS errors",
        )
    )
    line_offsets = validated.selectExpr(
        *keys,
        f"sum(lines) OVER ({file_window} ORDER BY part_no) - lines AS lines_before",
        f"max({IS_UNREADABLE}) OVER ({file_window}) AS spoilt",
    )
    return (
        lookup(validated, line_offsets, keys)
        .where(f"{IS_UNREADABLE} OR NOT spoilt")
        .selectExpr("payload_id", "lines_before", "inline(errors)")
        .selectExpr("payload_id", "error", "lines_before + line_no", "line")
    )


def summarise_validation(files: DataFrame, errors: DataFrame) -> DataFrame:
    """Return one row per ``kind`` and ``file_id``, with its ``errors`` count and a ``valid`` flag."""
    counts = files.selectExpr("kind", "file_id", "0 AS errors").union(
        errors.selectExpr("kind", "file_id", "1")
    )
    return counts.groupBy("kind", "file_id").agg(
        *exprs("sum(errors) AS errors", "sum(errors) = 0 AS valid")
    )
