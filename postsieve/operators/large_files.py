"""Extract hosts from a line-delimited file read in parts, using the same rules as for a single payload.

Parts are parsed independently, and file-level rules are applied by aggregating over them: one invalid byte makes
the whole file unreadable, and the fallback text search applies only if no line in any part is a host.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.hosts import HOST_IN_TEXT_REGEX
from postsieve.functions.sql import literal
from postsieve.operators.payloads import IS_UNREADABLE, extract_valid_hosts
from postsieve.scale.joins import JoinSide, lookup
from postsieve.scale.stages import materialise_to_parquet
from postsieve.sources.feeds import Feeds
from postsieve.sources.fetches import Fetches
from postsieve.sources.suffixes import Suffixes

# Parse outcomes for a part, in precedence order. A file's outcome is the minimum over its parts.
_SPOILT, _PARSED, _SEARCHED, _FRUITLESS = range(4)
_PARSE_OUTCOME_EXPR = f"""CASE
    WHEN {IS_UNREADABLE} THEN {_SPOILT}
    WHEN size(hosts) = 0 THEN {_FRUITLESS}
    WHEN via = 'parser' THEN {_PARSED}
    ELSE {_SEARCHED} END"""


def extract_hosts_from_parts(
    feeds: Feeds, parts: DataFrame, suffixes: Suffixes
) -> DataFrame:
    """Extract hosts like ``extract_valid_hosts``, returning one row per part that contributes hosts to its file.

    A file with no hosts yields one row. If the file is unreadable, that row has the bytes of its first invalid part.
    """
    parsed = _parse_parts(feeds, parts, suffixes)
    fallback_files = JoinSide.of(
        _aggregate_file_outcomes(parsed)
        .where(f"file.fate >= {_SEARCHED}")
        .select("payload_id")
    )
    if not fallback_files.table.isEmpty():
        fallback_parts = _prepend_unconsumed_newlines(
            lookup(parts, fallback_files, "payload_id", "left_semi")
        )
        resolved_parts = lookup(parsed, fallback_files, "payload_id", "left_anti")
        parsed = resolved_parts.unionByName(
            _parse_parts(feeds, fallback_parts, suffixes)
        )
    part_filter = "fate = file.fate AND (size(hosts) > 0 OR part_no = file.part_no)"
    return (
        lookup(parsed, _aggregate_file_outcomes(parsed), "payload_id")
        .where(part_filter)
        .drop("fate", "file")
    )


def _parse_parts(feeds: Feeds, parts: DataFrame, suffixes: Suffixes) -> DataFrame:
    rekeyed = parts.withColumns(
        {
            "file_id": F.col("payload_id"),
            "payload_id": F.xxhash64("payload_id", "part_no"),
        }
    )
    parsed = (
        extract_valid_hosts(Fetches(feeds, rekeyed), suffixes)
        .drop("payload_id")
        .withColumnRenamed("file_id", "payload_id")
    )
    return materialise_to_parquet(
        parsed.selectExpr("*", f"{_PARSE_OUTCOME_EXPR} AS fate"), "file-parts"
    )


def _aggregate_file_outcomes(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("payload_id").agg(
        F.expr("min(struct(fate, part_no)) AS file")
    )


def _prepend_unconsumed_newlines(parts: DataFrame) -> DataFrame:
    """Prepend the preceding newline to each part, unless a whole-file regex search would have consumed it.

    For each part, check whether a match consumes its last character, both with and without a leading newline.
    A fold over the ordered parts then selects the case that applies.
    """

    def consumes_last_char(prefix: str) -> str:
        masked_body = f"regexp_replace({prefix} || decode(body, 'ISO-8859-1'), {literal(HOST_IN_TEXT_REGEX)}, '#')"
        return f"if(right({masked_body}, 1) IN ('', '#'), 'y', 'n')"

    cases_expr = f"struct(part_no, {consumes_last_char(literal(''))} AS if_used, {consumes_last_char(literal('\n'))} AS if_free)"
    consumed_expr = "aggregate(parts, 'y', (used, part) -> used || if(endswith(used, 'y'), part.if_used, part.if_free)) AS used"
    prefixes = (
        parts.groupBy("payload_id")
        .agg(F.expr(f"sort_array(collect_list({cases_expr})) AS parts"))
        .selectExpr("*", consumed_expr)
        .selectExpr("payload_id", "used", "posexplode(parts.part_no) AS (pos, part_no)")
        .selectExpr(
            "payload_id",
            "part_no",
            "if(substring(used, pos + 1, 1) = 'y', X'', X'0A') AS start",
        )
    )
    return (
        lookup(parts, prefixes, ["payload_id", "part_no"])
        .withColumn("body", F.concat("start", "body"))
        .drop("start")
    )
