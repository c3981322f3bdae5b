"""Charset decoding and IDNA encoding, the two conversions that may require Python.

Common cases run in the JVM. The rest fall back to pandas UDFs, which is why those functions return a
``Column``. The UDFs are closures over the standard library, so executors do not need to import this package.
"""

import codecs

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from postsieve.functions.hosts import has_empty_label
from postsieve.functions.text import is_ascii


def decode_in_jvm(body: str, charset: str) -> str | None:
    """Return a strict decoding expression (null for invalid bytes), or None if ``decode_in_python`` is required."""
    try:
        codec_name = codecs.lookup(charset).name
    except (LookupError, ValueError):
        return "CAST(NULL AS string)"
    latin1_text = f"decode({body}, 'ISO-8859-1')"
    return {
        "utf-8": f"try_validate_utf8(CAST({body} AS string))",
        "iso8859-1": latin1_text,
        "ascii": f"if(octet_length({latin1_text}) = octet_length({body}), CAST({body} AS string), NULL)",
    }.get(codec_name)


def decode_in_python(body: str, charset: str) -> Column:
    """Strictly decode bytes using any Python codec, specified per row; null for invalid bytes."""

    def decode(data: bytes | None, encoding: str) -> str | None:
        if data is None:
            return None
        try:
            # The round trip rejects lone surrogates, which a few codecs allow.
            return data.decode(encoding).encode().decode()
        except (LookupError, ValueError):
            return None

    @F.pandas_udf("string")
    def decode_charset(bodies: pd.Series, charsets: pd.Series) -> pd.Series:
        return pd.Series(map(decode, bodies, charsets), dtype=object)

    return decode_charset(F.expr(body), F.expr(charset))


def idna_host(host: str) -> Column:
    """Convert a normalised host to ASCII using IDNA 2003; null if a label is empty or too long."""

    def to_ascii(hostname: str) -> str | None:
        try:
            return hostname.encode("idna").decode()
        except UnicodeError:
            return None

    @F.pandas_udf("string")
    def encode_idna(hostnames: pd.Series) -> pd.Series:
        return hostnames.map(to_ascii, na_action="ignore")

    is_valid_ascii = f"{is_ascii(host)} AND NOT ({has_empty_label(host)} OR {host} RLIKE '[^.]{{64}}')"
    return F.coalesce(
        F.expr(f"if({is_valid_ascii}, {host}, NULL)"),
        encode_idna(F.expr(f"if({is_ascii(host)}, NULL, {host})")),
    )
