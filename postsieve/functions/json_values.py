"""Parse JSON with an unknown schema, preserving types, key order and duplicate keys.

``from_json`` with a fixed schema silently turns a mistyped field into null, or a number into a string.
``parse_json`` sorts keys and rejects duplicates. Both ignore trailing text after the document. Instead, ``parse``
prefixes every string with an apostrophe marker, and the other functions unpack one level at a time.

A *value* is text whose first character identifies its type: ``'`` for a string, ``[`` for an array, ``{`` for an
object and anything else for a scalar. JSON null is the value ``null``; SQL null means the value is missing.
"""

import json

from postsieve.functions.sql import let, literal

_STRING_MARKER = "'"
_STRING_REGEX = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_BLANK_REGEX = r"\A(?:null|false|'|\[\s*\]|\{\s*\}|-?0(?:\.0+)?(?:[eE][-+]?[0-9]+)?)\z"
_ESCAPED_CHARACTERS = ("\\", '"', *map(chr, range(32)), "\x7f")
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse(text: str) -> str:
    """Parse a JSON document into a value; null if the text is not exactly one valid document."""
    marked_json = f"""regexp_replace({text}, {literal(_STRING_REGEX)}, {literal('"' + _STRING_MARKER + "$1")})"""
    # The "end" sentinel has no marker, so it cannot come from the input. Reaching it proves all input was parsed.
    with_sentinel = f"""from_json(concat('[', {marked_json}, ',"end"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return let(
        "pair",
        with_sentinel,
        "if(get(pair, 1) = 'end', coalesce(pair[0], 'null'), NULL)",
    )


def is_object(value: str) -> str:
    return f"startswith({value}, '{{')"


def is_array(value: str) -> str:
    return f"startswith({value}, '[')"


def is_blank(value: str) -> str:
    """Check whether the value is missing, null, false, zero or empty."""
    return f"coalesce({value} RLIKE {literal(_BLANK_REGEX)}, true)"


def as_string(value: str) -> str:
    """Return the text of a string value; null for any other type."""
    return f"if(startswith({value}, {literal(_STRING_MARKER)}), substring({value}, 2), NULL)"


def elements(value: str) -> str:
    """Return the elements of an array, in order; null for any other type."""
    items = f"if({is_array(value)}, from_json({value}, 'array<string>', {_STRICT_JSON_OPTIONS}), NULL)"
    return f"transform({items}, item -> coalesce(item, 'null'))"


def as_string_array(value: str) -> str:
    """Return the text of each string element of an array, in order; null if the value is not an array."""
    return f"array_compact(transform({elements(value)}, item -> {as_string('item')}))"


def members(value: str) -> str:
    """Return an object's ``(key, value)`` pairs in source order, including duplicate keys; null for any other type."""
    pairs = f"map_entries(if({is_object(value)}, from_json({value}, 'map<string, string>', {_STRICT_JSON_OPTIONS}), NULL))"
    return f"transform({pairs}, m -> struct(substring(m.key, 2) AS key, coalesce(m.value, 'null') AS value))"


def member(pairs: str, key: str) -> str:
    """Return the last value for a key in an object's ``members``."""
    return f"try_element_at(filter({pairs}, m -> m.key = {literal(key)}), -1).value"


def quote_json_string(text: str) -> str:
    """Quote text as a JSON string, escaping only quotes, backslashes and control characters in short lowercase form."""
    escaped = text
    for character in _ESCAPED_CHARACTERS:
        escaped = f"replace({escaped}, chr({ord(character)}), {literal(json.dumps(character)[1:-1])})"
    return rf"""concat('"', if({text} RLIKE r'["\\\p{{Cntrl}}]', {escaped}, {text}), '"')"""
