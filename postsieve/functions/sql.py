"""Helpers for building SQL expression strings."""

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_STRING_ARRAY = "CAST(array() AS array<string>)"


def literal(value: str | int) -> str:
    """Return the value as an escaped SQL literal, safe for untrusted input."""
    if isinstance(value, int):
        return str(value)
    # "${" would start a variable substitution, even inside quotes.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Check whether the value is one of the choices. Spark evaluates a long IN list as a hash set."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def value_counts(values: str) -> str:
    """Count occurrences of each distinct array element, returning structs of ``value`` and ``copies``."""
    # In a sorted array, a value's count is the distance from its first index to the next value's first index.
    run_boundaries = "filter(sequence(0, size(sorted)), n -> n IN (0, size(sorted)) OR sorted[n] != sorted[n - 1])"
    run = "struct(sorted[start] AS value, bigint(firsts[n + 1] - start) AS copies)"
    runs = f"transform(slice(firsts, 1, size(firsts) - 1), (start, n) -> {run})"
    return let("sorted", f"sort_array({values})", let("firsts", run_boundaries, runs))


def render_template(template: str, **values: str) -> str:
    """Render a template, replacing each ``{name}`` placeholder with the value of its SQL expression."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts += [literal(text), values[name]] if name else [literal(text)]
    return f"concat({', '.join(parts)})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for methods that require them, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]
