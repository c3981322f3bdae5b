"""Read, edit and write the manually maintained catalogue JSON document.

Each entry is carried as raw JSON text, so fields of any name and type are preserved. A document of any size is read
and serialised in parallel, and saved as a single regular file.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.json_values import quote_json_string
from postsieve.functions.sql import exprs
from postsieve.operators.catalogue import (
    validate_edits,
    edits_to_entries,
    services_to_entries,
    merge_entries,
)
from postsieve.scale.joins import lookup
from postsieve.scale.ordering import NumberedRows, number_rows
from postsieve.scale.stages import pin
from postsieve.sources.json_objects import MEMBER_SCHEMA, dump_json, load, read_members
from postsieve.storage.folders import Folder
from postsieve.storage.tables import create_empty_df
from postsieve.storage.text_files import TextFileLayout, write_single_file

ENTRY_FIELDS = "hosts array<string>, mx_hosts array<string>, type string, signup_verification string"
_DOCUMENT_LAYOUT = TextFileLayout("{\n", ",\n", "\n}\n", "{}\n")

# Pickle this module's helpers by value so executors do not need to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_document(document: Folder) -> DataFrame:
    """Read one row per ``service``, with its ``key`` and ``entry`` as JSON, its ``place`` and an ``editable`` flag.

    A missing document is treated as empty. An entry is editable if it is an object whose host lists are string arrays.
    """
    members = (
        read_members(document, _is_editable)
        if document.exists()
        else create_empty_df(document.spark, MEMBER_SCHEMA)
    )
    return members.withColumnsRenamed(
        {"name": "service", "value": "entry", "fits": "editable"}
    )


def services_to_members(services: DataFrame) -> NumberedRows:
    """Number services in name order and serialise their other non-null columns to a JSON ``entry``."""
    renamed = services.withColumnRenamed("service_type", "type")
    entry = F.to_json(F.struct(*renamed.drop("service").columns)).alias("entry")
    return number_rows(
        renamed.select(
            "service", F.expr(quote_json_string("service")).alias("key"), entry
        ),
        "service",
    )


def apply_member_edits(
    members: DataFrame, edits: DataFrame
) -> tuple[NumberedRows, DataFrame]:
    """Upsert edits; return the ordered entries with their ``change``, and the rejected edits with their ``reason``.

    Existing services keep their positions, and new ones are appended in order of their first accepted edit.
    """
    malformed = members.where("NOT editable").selectExpr(
        "service", "'malformed_entry' AS flaw"
    )
    validated = lookup(validate_edits(edits), malformed, "service")
    validated = pin(
        validated.selectExpr(*edits.columns, "coalesce(reason, flaw) AS reason")
    )
    affected = (
        validated.where("reason IS NULL")
        .groupBy("service")
        .agg(*exprs("min(struct(edited_at, edit_id)) AS first_edit"))
    )
    existing = parse_entry_fields(members.join(affected, "service", "left_semi"))
    merged = merge_entries(
        edits_to_entries(validated).unionByName(services_to_entries(existing))
    ).join(affected, "service")
    values = """to_json(struct(
        hosts, mx_hosts,
        if(service_type_stamp IS NULL, NULL, service_type) AS type,
        if(signup_verification_stamp IS NULL, NULL, signup_verification) AS signup_verification)) AS new_values"""
    change = "CASE WHEN entry IS NULL THEN 'added' WHEN first_edit IS NULL THEN 'untouched' ELSE 'edited' END AS change"
    joined = members.join(
        merged.selectExpr("service", "first_edit", values), "service", "full"
    ).selectExpr("*", change)
    key = F.expr(f"coalesce(key, {quote_json_string('service')})")
    update_udf = F.pandas_udf(_update_entries, "string")
    edited = pin(
        joined.withColumns(
            {"key": key, "entry": update_udf("entry", "new_values")}
        ).drop("new_values")
    )
    return number_rows(
        edited, F.asc_nulls_last("place"), "first_edit"
    ), validated.where("reason IS NOT NULL")


def parse_entry_fields(members: DataFrame) -> DataFrame:
    """Parse the known fields of each ``entry`` into additional columns, named as in the ``services`` table."""
    parsed = members.withColumn("fields", F.from_json("entry", ENTRY_FIELDS)).select(
        *members.columns, "fields.*"
    )
    return parsed.withColumnRenamed("type", "service_type")


def write_document(ordered_entries: NumberedRows, file: Folder) -> None:
    """Write the entries to a single file as one JSON object. Concurrent readers see the previous version."""
    write_single_file(
        ordered_entries.rows.selectExpr("concat('  ', key, ': ', entry)"),
        file,
        _DOCUMENT_LAYOUT,
    )


def _is_editable(entry: object) -> bool:
    arrays = (
        [entry.get(field) for field in ("hosts", "mx_hosts")]
        if isinstance(entry, dict)
        else [False]
    )
    non_null_arrays = (array for array in arrays if array is not None)
    return all(
        isinstance(array, list) and {*map(type, array)} <= {str, type(None)}
        for array in non_null_arrays
    )


def _update_entries(olds: pd.Series, news: pd.Series) -> pd.Series:
    return pd.Series(map(_update_entry, olds, news), dtype=object)


def _update_entry(old: str | None, new: str | None) -> str:
    if new is None:
        return old
    fields, changes = load(old or "{}"), load(new)
    if "mx_hosts" not in fields and not changes["mx_hosts"]:
        del changes["mx_hosts"]
    return dump_json(fields | changes)
