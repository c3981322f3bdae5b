"""Parsers that split payload text into entries.

Each returns an ``array<string>``. A null element is a placeholder for a line without an entry, so positions
match line numbers. A null array means the payload is invalid and must not be searched for hosts.
"""

from postsieve.functions import json_values
from postsieve.functions.hosts import after_first_at
from postsieve.functions.sql import EMPTY_STRING_ARRAY, let, literal
from postsieve.functions.text import split_lines, strip

# The host at the end of an address issued by a mailbox service.
ADDRESS_SUFFIX_REGEX = r"(?d)\A.+?@?([a-z0-9.-]{1,128})\z"
# A line of a hash feed. Any text after the hex digest remains part of the value.
HASH_LINE_REGEX = r"\A[0-9a-f]{40}"

_CSV_QUOTED = r'"((?:[^"]++|"")*+)"'
_CSV_FIELD = rf'\G((?:{_CSV_QUOTED}|(?!"))[^,]*+),'


def line_entries(text: str) -> str:
    """Return the stripped lines, with null for blank lines and ``#`` comments."""
    stripped = f"transform({split_lines(text)}, line -> {strip('line')})"
    return f"transform({stripped}, line -> if(line = '' OR startswith(line, '#'), NULL, line))"


def address_entries(text: str) -> str:
    """Extract the substring after the first ``@`` of each line."""
    return f"transform({split_lines(text)}, line -> {after_first_at('line')})"


def socket_entries(text: str) -> str:
    """Extract the comma-separated values from the first line that starts with ``D``."""
    host_line = f"get(filter({split_lines(text)}, line -> startswith(line, 'D')), 0)"
    return f"coalesce(split(substring({host_line}, 2), ','), {EMPTY_STRING_ARRAY})"


def extract_hash_lines(text: str) -> str:
    """Return the lowercased lines that start with a SHA-1 digest."""
    return f"filter({split_lines(f'lower({text})')}, line -> line RLIKE {literal(HASH_LINE_REGEX)})"


def json_entries(text: str) -> str:
    """Extract an array's strings or the host of an object's ``email``; either may be nested under ``domains``.

    Any other document is invalid. A top-level empty array is also invalid, but one under ``domains`` is accepted.
    """
    document = json_values.parse(
        rf"if(startswith({text}, '\ufeff'), substring({text}, 2), {text})"
    )
    unwrapped = f"""coalesce(
        {json_values.member(json_values.members("top"), "domains")},
        if({json_values.is_blank("top")}, NULL, top))"""
    email = let(
        "email",
        json_values.member(json_values.members("content"), "email"),
        json_values.as_string("email"),
    )
    email_host = f"regexp_extract_all({email}, {literal(ADDRESS_SUFFIX_REGEX)}, 1)"
    entries = f"""coalesce(
        array_remove({json_values.as_string_array("content")}, ''),
        {let("found", email_host, "if(size(found) > 0, found, NULL)")})"""
    return let("content", let("top", document, unwrapped), entries)


def extract_csv_column(text: str, column_name: str) -> str:
    """Extract the non-empty values of the column with the header ``column_name``. Each line is one record."""
    column_index = f"CAST(array_position({_parse_csv_fields('records[0]')}, {literal(column_name)}) AS int) - 1"
    value = let(
        "field",
        f"get({_parse_csv_fields('record')}, wanted)",
        "if(field = '', NULL, field)",
    )
    values = f"transform(records, (record, n) -> if(n = 0, NULL, {value}))"
    return let("records", split_lines(text), let("wanted", column_index, values))


def _parse_csv_fields(line: str) -> str:
    """Split a CSV line into unquoted fields; null if a quote is unterminated."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(_CSV_FIELD)}, 1)"
    quoted_regex = literal(f"(?s){_CSV_QUOTED}(.*)")
    unquoted = f"""if(
        startswith(field, '"'),
        concat(replace(regexp_extract(field, {quoted_regex}, 1), '""', '"'), regexp_extract(field, {quoted_regex}, 2)),
        field)"""
    is_fully_parsed = f"array_join(written, ',') = {line}"
    return let(
        "written",
        raw_fields,
        f"if({is_fully_parsed}, transform(written, field -> {unquoted}), NULL)",
    )
