"""Chained regex extraction for feeds. Patterns use Python syntax with ASCII character classes.

Most patterns behave identically in Java and run in the JVM. The rest fall back to a pandas UDF: those with Python-only
syntax, and those with a repeated group, which Java matches recursively, risking a stack overflow on long pages.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postsieve.functions.sql import EMPTY_STRING_ARRAY, literal

_FIND_ALL_UDF_NAME = "postsieve_find_all"
_MATCHES_NOTHING = "(?!)"

_ESCAPE = r"\\[dDsSwWnrtf !-/:-@\[-`{-~]"
_CLASS = rf"\[\^?+(?:{_ESCAPE}|&(?!&)|[^\\\[\]&])++\]"
_CHARACTER = rf"{_ESCAPE}|{_CLASS}|[^\\\[\](){{}}|^$*+?]"
_QUANTIFIER = r"(?:[*+?]|\{[0-9]{1,3}(?:,[0-9]{0,3})?\})\??"
_NAMED_GROUP = r"\(\?P<\w+>"
_STRUCTURE = rf"{_NAMED_GROUP}|\(\?:|\((?!\?)|\)\?{{0,2}}|[|^$]"
_LOOKAHEAD = rf"\(\?[=!](?:(?:{_CHARACTER})(?:{_QUANTIFIER})?|\|)*+\)"
_JVM_COMPATIBLE_REGEX = re.compile(
    rf"(?:\(\?[is]+\))?(?:(?:{_CHARACTER})(?:{_QUANTIFIER})?|{_LOOKAHEAD}|{_STRUCTURE})*+"
)


@dataclass(frozen=True)
class Pattern:
    """A validated regex, with its Java equivalent if it can run in the JVM."""

    regex: str
    groups: int
    java_regex: str | None


PatternChain = Sequence[Pattern | None]


@cache
def checked_pattern(regex: str | None) -> Pattern | None:
    """Compile a feed's regex on the driver so that a bad one cannot fail every task; None if null or invalid."""
    if pattern_error(regex):
        return None
    return Pattern(regex, re.compile(regex, re.ASCII).groups, _to_java_regex(regex))


def pattern_error(regex: str | None) -> str | None:
    """Return the validation error for a regex, or None if it is valid."""
    if regex is None:
        return "a pattern is null"
    try:
        re.compile(regex, re.ASCII)
    except (re.error, ValueError, OverflowError, RecursionError) as error:
        return f"{regex}: {error}"
    return None


def needs_python(chain: PatternChain) -> bool:
    return any(pattern is not None and pattern.java_regex is None for pattern in chain)


def apply_chain(text: str, chain: PatternChain) -> str:
    """Apply each pattern to the previous pattern's matches and return the matches of the last one.

    Each match yields group 1, or the whole match if the pattern has no groups. An invalid pattern matches nothing.
    """
    if needs_python(chain):
        return apply_chain_in_python(text, chain_literal(chain))
    matches = f"array({text})"
    for pattern in chain:
        if pattern is None:
            matches = EMPTY_STRING_ARRAY
        else:
            matches = f"regexp_extract_all({text}, {literal(pattern.java_regex)}, {min(pattern.groups, 1)})"
        text = rf"array_join({matches}, '\n')"
    return matches


def chain_literal(chain: PatternChain) -> str:
    return f"array({', '.join(literal(pattern.regex if pattern else _MATCHES_NOTHING) for pattern in chain)})"


def apply_chain_in_python(text: str, chain: str) -> str:
    """Like ``apply_chain``, with a ``chain_literal`` per row. Call ``register_python_patterns`` on the session first."""
    return f"{_FIND_ALL_UDF_NAME}({text}, {chain})"


def register_python_patterns(spark: SparkSession) -> None:
    """Register the regex UDF. It is a closure over the standard library, so executors do not need this package."""
    if spark.catalog.functionExists(_FIND_ALL_UDF_NAME):
        return

    def find_all(text: str | None, chain: Sequence[str]) -> list[str] | None:
        if text is None:
            return None
        matches = [text]
        for pattern in (re.compile(regex, re.ASCII) for regex in chain):
            matches = [
                match[min(pattern.groups, 1)] or ""
                for match in pattern.finditer("\n".join(matches))
            ]
        return matches

    @F.pandas_udf("array<string>")
    def find_in_pages(texts: pd.Series, chains: pd.Series) -> pd.Series:
        return pd.Series(map(find_all, texts, chains), dtype=object)

    spark.udf.register(_FIND_ALL_UDF_NAME, find_in_pages)


def _to_java_regex(regex: str) -> str | None:
    def replace_construct(construct: str, replacement: str) -> str:
        return re.sub(
            f"({_ESCAPE}|{_CLASS})|{construct}",
            lambda match: match[1] or replacement,
            regex,
        )

    # The Python and Java regex engines also advance differently after a zero-length match.
    if not _JVM_COMPATIBLE_REGEX.fullmatch(regex) or re.match(
        replace_construct(_LOOKAHEAD, ""), ""
    ):
        return None
    return "(?d)" + replace_construct(_NAMED_GROUP, "(")
