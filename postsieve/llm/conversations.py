"""Repair chat logs into an optional system turn followed by pairs of user and assistant turns.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. Each turn is flagged with the first fault that applies:
*blank* (whitespace only), *duplicate* (same role and text as an earlier turn) or *truncated* (does not end in ".", "!"
or "?"). Blank and duplicate turns are dropped, and ``role_edits`` finds the minimum-cost edits for the rest. The Python
search receives only one symbol per turn.

Typical conversations need a single shuffle. Oversized ones are split into segments, each reduced to a cost table. The
same search runs over those tables to determine the boundary states, and the segments are then repaired in parallel.

A null role or text is treated as a single space, and roles are identified by their first letter. Turns are ordered by
number (nulls first), then by role and text, so a repeated row is a duplicate. Extra columns and rows with a null
``conv_id`` are ignored. Empty input gives an empty result, and a conversation with nothing to keep has no output turns.
"""

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs, literal
from postsieve.llm import role_edits
from postsieve.llm.batches import (
    Batches,
    rows_to_columns,
    groups,
    map_batches,
    iter_rows,
)
from postsieve.llm.corpus import stored
from postsieve.llm.role_edits import DOOMED, END, START, EditCosts, Move, Step
from postsieve.scale.joins import JoinSide, lookup, union_all
from postsieve.scale.ordering import with_running_total

FAULTS = ("blank", "duplicate", "truncated")
# Maximum segment size, excluding its last turn. A turn's size is its byte length plus a fixed overhead.
SEGMENT_WEIGHT = 2**22
_TURN_SIZE_EXPR = "128L + octet_length(role) + octet_length(text)"
_LAST_CHARACTER = f"right(trim(TRAILING {literal(' \t\n\v\f\r')} FROM text), 1)"
_MOVES_SCHEMA = "array<struct<source: int, target: int, cost: bigint, label: string>>"


@dataclass(frozen=True)
class RepairResult:
    segments: DataFrame
    """One row per ``conv_id`` and ``segment``, with the repaired ``turns``, ``audit``, ``cost`` and fault counts."""
    outlines: DataFrame
    """One row per ``conv_id``, with ``gaps`` (missing turn count, null on 64-bit overflow) and ``cut`` (true if split)."""
    any_cut: bool

    def turns(self) -> DataFrame:
        """Return the repaired turns. ``segment`` and ``place`` define their order; inserted turns have a null ``turn``."""
        exploded = self.segments.selectExpr(
            "conv_id", "segment", "posexplode(turns) AS (place, repaired)"
        )
        return exploded.select("conv_id", "segment", "place", "repaired.*")

    def summary(self, expected: DataFrame | None = None) -> DataFrame:
        """Return each conversation's fault counts, edits, and the SHA-256 of its repaired ``role:text`` lines.

        ``illegal`` counts invalid role transitions between adjacent turns. Every ``conv_id`` in ``expected``
        is also included, as an empty conversation if it had no input rows.
        """
        transcript_expr = (
            r"array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\n')"
        )
        digest_expr = f"if(cut, NULL, sha2({transcript_expr}, 256)) AS digest"
        parts = [
            self.outlines,
            self.segments.selectExpr("* EXCEPT (turns)", digest_expr),
        ]
        if expected is not None:
            parts.append(expected.selectExpr("bigint(conv_id) AS conv_id").dropna())
        if self.any_cut:
            # Partial SHA-256 digests cannot be merged, so stream each conversation's segments through a single task.
            chunks = self.segments.where("cut AND size(turns) > 0")
            chunks = chunks.selectExpr(
                "conv_id", "segment", f"binary({transcript_expr}) AS lines"
            ).repartition("conv_id")
            sorted_chunks = chunks.sortWithinPartitions("conv_id", "segment")
            parts.append(
                stored(
                    map_batches(
                        sorted_chunks,
                        _hash_conversations,
                        "conv_id bigint, digest string",
                    ),
                    "transcripts",
                )
            )
        agg_exprs = exprs(
            *(
                f"coalesce(sum({metric}), 0) AS {metric}"
                for metric in (*FAULTS, "cost")
            ),
            "if(count(cut) = 0, 0L, max(gaps)) AS gaps",
            "sort_array(collect_list(struct(segment, initials, audit)) FILTER (WHERE audit IS NOT NULL)) AS segments",
            "coalesce(max(digest), sha2('', 256)) AS repaired_sha256",
        )
        initials_expr = "array_join(segments.initials, '')"
        illegal_expr = f"greatest(length({initials_expr}) - 1L, 0) - regexp_count({initials_expr}, '[sa](?=u)|u(?=a)') AS illegal"
        audit_expr = "array_join(segments.audit, '') AS audit"
        aggregated = union_all(*parts).groupBy("conv_id").agg(*agg_exprs)
        return aggregated.selectExpr(
            "conv_id",
            "gaps",
            *FAULTS,
            illegal_expr,
            "cost",
            audit_expr,
            "repaired_sha256",
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair each conversation at minimum cost, breaking ties by the smallest audit string."""
    if min(costs.rerole, costs.delete, costs.insert) <= 0 or costs.truncated < 0:
        raise ValueError("Every edit must have a positive cost.")
    steps = role_edits.steps_by_symbol(costs)
    rows = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, ' ') AS role",
        "coalesce(text, ' ') AS text",
    )
    gaps_expr = "try_cast(CAST(max(turn) AS decimal(20)) - min(turn) + 1 - count(DISTINCT turn) AS bigint)"
    agg_exprs = exprs(
        f"if(count(turn) = 0, 0L, {gaps_expr}) AS gaps",
        f"sum({_TURN_SIZE_EXPR}) > {SEGMENT_WEIGHT} AS cut",
    )
    conv_stats = stored(
        rows.groupBy("conv_id").agg(*agg_exprs), "conversation_outlines"
    )
    has_long_convs = not conv_stats.where("cut").isEmpty()
    if has_long_convs:
        long_conv_ids = JoinSide.of(conv_stats.where("cut").select("conv_id"))
        short_convs, long_convs = (
            lookup(rows, long_conv_ids, "conv_id", how)
            for how in ("left_anti", "left_semi")
        )
        segments = _segment_short_conversations(short_convs).unionByName(
            _with_boundary_states(_segment_long_conversations(long_convs), steps)
        )
    else:
        segments = _segment_short_conversations(rows)
    return RepairResult(
        stored(_repair_segments(segments, steps), "repaired_segments"),
        conv_stats,
        has_long_convs,
    )


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    is_duplicate_expr = "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 AS repeats"
    segments = _collect_segments(
        rows.repartition("conv_id").selectExpr(
            "*", is_duplicate_expr, "0L AS segment", "true AS closes"
        )
    )
    return segments.selectExpr(
        "*", f"{START} AS source", f"{START} AS target", "false AS cut"
    )


def _segment_long_conversations(rows: DataFrame) -> DataFrame:
    """Segment long conversations without shuffling a whole conversation, or all duplicates of a turn, to one task."""
    with_row_ids = stored(
        rows.selectExpr("*", "monotonically_increasing_id() AS row_id"),
        "long_conversations",
    )
    with_offsets = with_running_total(
        with_row_ids, ["conv_id"], ["turn", "role", "text", "row_id"], _TURN_SIZE_EXPR
    )
    with_offsets = stored(
        with_offsets.selectExpr("*", "sha2(text, 256) AS digest"), "placed_turns"
    )
    dedup_keys = ["conv_id", "role", "digest"]
    first_occurrences = (
        with_offsets.groupBy(dedup_keys)
        .agg(*exprs("min(total_before) AS first", "count(*) AS copies"))
        .where("copies > 1")
    )
    flagged = lookup(with_offsets, first_occurrences, dedup_keys).selectExpr(
        "*",
        "coalesce(total_before > first, false) AS repeats",
        f"total_before div {SEGMENT_WEIGHT} AS segment",
        f"total_before + {_TURN_SIZE_EXPR} = group_total AS closes",
    )
    return stored(_collect_segments(flagged), "segments")


def _collect_segments(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per segment, with its sorted ``turns`` and their ``symbols``."""
    fault_expr = """CASE
        WHEN ending = '' THEN 'blank'
        WHEN repeats THEN 'duplicate'
        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    initial_expr = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial"
    symbol_expr = f"if(turn.fault IS NULL, turn.initial, if(turn.fault = 'truncated', upper(turn.initial), '{DOOMED}'))"
    symbols_expr = f"array_join(transform(turns, turn -> {symbol_expr}), '') || if(closes, '{END}', '') AS symbols"
    turns_expr = f"sort_array(collect_list(struct(turn, role, text, repeats, {fault_expr}, {initial_expr}))) AS turns"
    return (
        rows.selectExpr("*", f"{_LAST_CHARACTER} AS ending")
        .groupBy("conv_id", "segment")
        .agg(*exprs(turns_expr, "max(closes) AS closes"))
        .selectExpr("conv_id", "segment", "turns", symbols_expr)
    )


def _with_boundary_states(segments: DataFrame, steps: Mapping[str, Step]) -> DataFrame:
    def compute_cost_tables(batches: Batches):
        for batch in batches:
            moves = [
                role_edits.compose_steps(steps, symbols)
                for symbols in batch["symbols"].to_pylist()
            ]
            yield batch["conv_id"], batch["segment"], moves

    def resolve_boundary_states(batches: Batches):
        for conv_id, chunks in groups(batches, "conv_id"):
            rows = (row for chunk in chunks for row in iter_rows(chunk))
            segment_ids, cost_tables = rows_to_columns(
                (segment_id, [Move(**move) for move in moves])
                for _, segment_id, moves in rows
            )
            best_moves = role_edits.find_min_cost_moves(cost_tables, START, START)
            yield rows_to_columns(
                (conv_id, segment_id, move.source, move.target)
                for segment_id, move in zip(segment_ids, best_moves)
            )

    key_schema = "conv_id bigint, segment bigint"
    segment_costs = map_batches(
        segments.drop("turns"),
        compute_cost_tables,
        f"{key_schema}, moves {_MOVES_SCHEMA}",
    )
    sorted_costs = segment_costs.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    states = map_batches(
        sorted_costs, resolve_boundary_states, f"{key_schema}, source int, target int"
    )
    return lookup(segments, states, ["conv_id", "segment"]).selectExpr(
        "*", "true AS cut"
    )


def _repair_segments(segments: DataFrame, steps: Mapping[str, Step]) -> DataFrame:
    repaired_turns_expr = """zip_with(script.origins, script.roles, (origin, role) -> struct(
        get(turns, origin).turn AS turn,
        coalesce(role, get(turns, origin).role) AS role,
        coalesce(get(turns, origin).text, '') AS text)) AS turns"""
    return segments.withColumn("script", _edit_script_column(steps)).selectExpr(
        "conv_id",
        "segment",
        "cut",
        *(
            f"bigint(size(filter(turns.fault, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ),
        "array_join(turns.initial, '') AS initials",
        "script.audit",
        "script.cost",
        repaired_turns_expr,
    )


def _edit_script_column(steps: Mapping[str, Step]) -> Column:
    @F.pandas_udf("audit string, cost bigint, origins array<int>, roles array<string>")
    def compute_edit_scripts(
        batches: Iterator[tuple[pd.Series, ...]],
    ) -> Iterator[pd.DataFrame]:
        # Cache the results, since most conversations share one of a few symbol sequences.
        cached_edit_script = lru_cache(maxsize=512)(
            partial(role_edits.edit_script, steps)
        )
        for columns in batches:
            yield pd.DataFrame(
                list(map(cached_edit_script, *columns)),
                columns=role_edits.EditScript._fields,
            )

    return compute_edit_scripts("symbols", "source", "target")


def _hash_conversations(batches: Batches):
    for conv_id, chunks in groups(batches, "conv_id"):
        digest = hashlib.sha256()
        for index, lines in enumerate(
            lines for chunk in chunks for lines in chunk["lines"]
        ):
            digest.update(b"\n" * bool(index) + lines.as_py())
        yield [conv_id], [digest.hexdigest()]
