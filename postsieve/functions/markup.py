"""HTML entity decoding."""

import json
from functools import cache
from html.entities import html5

from postsieve.functions.sql import let, literal

_ENTITY_OR_TEXT = "&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[a-zA-Z0-9]{0,32};?|[^&]+"
# Eight significant digits already exceed the maximum code point, so further digits can be ignored.
_ENTITY_NUMBER = "&#[xX]?0*([0-9a-fA-F]{1,8})"


def decode_entities(text: str, ascii_only: bool = False) -> str:
    """Decode named, decimal and hexadecimal HTML5 entities in the text.

    ``ascii_only`` skips the roughly 2,000 named non-ASCII entities, keeping their lookup table out of the query plan.
    """
    tokens = f"regexp_extract_all({text}, {literal(_ENTITY_OR_TEXT)}, 0)"
    decoded = f"""CASE
        WHEN startswith(piece, '&#') THEN {_decode_numeric_entity("piece")}
        WHEN startswith(piece, '&') THEN {_decode_named_entity("piece", _entity_table(ascii_only))}
        ELSE piece END"""
    return f"if(contains({text}, '&'), array_join(transform({tokens}, piece -> {decoded}), ''), {text})"


def _decode_numeric_entity(token: str) -> str:
    digits = f"regexp_extract({token}, {literal(_ENTITY_NUMBER)}, 1)"
    code_point = (
        f"CAST(conv({digits}, if({token} RLIKE '^&#[xX]', 16, 10), 10) AS bigint)"
    )
    # HTML interprets codes 128 to 159 as Windows-1252. Other control characters and noncharacters are dropped.
    cp1252_chars = "".join(
        bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
    )
    character = rf"""CASE
        WHEN code = 0 OR code > {0x10FFFF} OR (code >= {0xD800} AND code <= {0xDFFF}) THEN '\ufffd'
        WHEN (code < 32 AND code NOT IN (9, 10, 12, 13)) OR code = 127 THEN ''
        WHEN code < 128 THEN char(code)
        WHEN code < 160 THEN substring({literal(cp1252_chars)}, CAST(code - 127 AS int), 1)
        WHEN code % {0x10000} >= {0xFFFE} OR (code >= {0xFDD0} AND code <= {0xFDEF}) THEN ''
        ELSE decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32') END"""
    return let("code", code_point, character)


def _decode_named_entity(token: str, entity_map: str) -> str:
    """Decode the longest entity name that is a prefix of the token; some names do not require a semicolon."""
    decoded = f"concat(try_element_at({entity_map}, left({token}, n)), substring({token}, n + 1))"
    return f"""aggregate(
        sequence(length({token}), 1, -1), CAST(NULL AS string),
        (found, n) -> coalesce(found, {decoded}),
        found -> coalesce(found, {token}))"""


@cache
def _entity_table(ascii_only: bool) -> str:
    # Spark map lookups are linear scans, so the ASCII entities used in hosts come first.
    names = sorted(
        (name for name, text in html5.items() if text.isascii() or not ascii_only),
        key=html5.get,
    )
    entity_map = {f"&{name}": html5[name] for name in names}
    return f"from_json({literal(json.dumps(entity_map, ensure_ascii=False))}, 'map<string, string>')"
