"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from postsieve.llm import conversations, role_edits
from postsieve.llm.conversations import repair_conversations
from postsieve.llm.role_edits import END, START, EditCosts
from tests.llm.support import CLASHING_COLUMNS
from tests.support.rows import assert_same_rows, create_df, collect_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def enumerate_repairs(
    symbols: str, budget: int, costs: EditCosts, initials: str = "", audit: str = ""
):
    """Yield every audit string that costs exactly ``budget`` and produces a valid role sequence."""
    if budget < 0 or not re.fullmatch("s?(ua)*u?", initials):
        return
    if not symbols and not budget and re.fullmatch("(s?(ua)+)?", initials):
        yield audit
    options = [(symbols, costs.insert, role, "I") for role in "ua"]
    if symbols:
        truncation_cost = costs.truncated * symbols[0].isupper()
        options.append((symbols[1:], costs.delete, "", "D"))
        if symbols[0] != "-":
            options += [
                (symbols[1:], costs.rerole + truncation_cost, role, "R")
                for role in "ua"
            ]
            options.append((symbols[1:], truncation_cost, symbols[0].lower(), "K"))
    for remaining, cost, initial, edit in options:
        yield from enumerate_repairs(
            remaining, budget - cost, costs, initials + initial, audit + edit
        )


def reference_summary(rows: list[tuple]) -> tuple:
    """Summarise (turn, role, text) rows with dynamic programming, storing full audits keyed by last role initial."""
    rows = [
        (turn, *(" " if value is None else value for value in rest))
        for turn, *rest in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, *row))
    best_by_role, seen, faults = {"": (0, "", ())}, set(), []

    def apply_transitions(transitions: list[tuple]) -> dict:
        candidates = [
            (
                cost + edit_cost,
                audit + edit,
                (*lines, line) if line else lines,
                line[0] if line else last_role,
            )
            for last_role, (cost, audit, lines) in best_by_role.items()
            for edit_cost, edit, line in transitions
            if not line or last_role + line[0] in ("s", "u", "su", "ua", "au")
        ]
        return {
            candidate[3]: candidate[:3]
            for candidate in sorted(candidates, reverse=True)
        }

    inserts = [(0, "", None), (2, "I", "user:"), (2, "I", "assistant:")]
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        truncated = last_char not in ".!?"
        faults.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "truncated" if truncated else None
            )
        )
        seen.add((role, text))
        keep_or_rerole = [
            (truncated, "K", f"{role}:{text}"),
            (2 + truncated, "R", f"user:{text}"),
            (2 + truncated, "R", f"assistant:{text}"),
        ]
        for transitions in (
            inserts,
            inserts,
            [(3, "D", None)] + keep_or_rerole * (faults[-1] in (None, "truncated")),
        ):
            best_by_role = apply_transitions(transitions)
    for transitions in (inserts, inserts):
        best_by_role = apply_transitions(transitions)
    cost, audit, lines = min(best_by_role[last_role] for last_role in ("", "a"))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, conversations.FAULTS),
        sum(
            first[1][:1] + second[1][:1] not in ("su", "ua", "au")
            for first, second in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def generate_random_turns(conv_id: int, n_turns: int) -> list[tuple]:
    rng = random.Random(conv_id)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    endings = [".", ".", "?\t\n", "! ", "", " é", ".\x85"]
    texts = [None, "", " \r\x0b", "Again.", "again"]
    return [
        (
            conv_id,
            rng.choice([2 * n, 2 * n, 2 * n - 2, -n, None]),
            rng.choice(roles),
            (
                rng.choice(texts)
                if rng.random() < 0.3
                else f"Turn {n}{rng.choice(endings)}"
            ),
        )
        for n in range(n_turns)
    ]


def create_turns_df(rows: list[tuple]):
    clashing_columns = (
        *CLASHING_COLUMNS,
        "segment",
        "turns",
        "repeats",
        "cut",
        "first",
        "symbols",
    )
    return create_df(SCHEMA, rows).withColumns(
        {name: F.lit(name) for name in clashing_columns}
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=2, insert=1, truncated=2)]
)
def test_edit_script_has_minimum_cost_and_breaks_ties_lexicographically(costs):
    steps = role_edits.steps_by_symbol(costs)
    for symbols in map(
        "".join, (letters for n in range(5) for letters in product("suaoSA-", repeat=n))
    ):
        script = role_edits.edit_script(steps, symbols + END, START, START)
        assert script.audit == min(enumerate_repairs(symbols, script.cost, costs))
        assert not [
            audit
            for budget in range(script.cost)
            for audit in enumerate_repairs(symbols, budget, costs)
        ]


@pytest.mark.parametrize("segment_weight", [500, conversations.SEGMENT_WEIGHT])
def test_summaries_match_reference_regardless_of_segmentation(
    monkeypatch, settings, segment_weight
):
    monkeypatch.setattr(conversations, "SEGMENT_WEIGHT", segment_weight)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    chats = {n: generate_random_turns(n, n % 14) for n in range(-5, 400)} | {
        1000: generate_random_turns(1000, 1500)
    }
    chats[1001] = [(1001, 0, "user", "The same row.")] * 300
    chats[1002] = [
        (1002, 0, "user", "Very long. " * 500_000),
        (1002, 1, "assistant", "Indeed." + " " * 500_000),
    ]
    chats[1003] = [(1003, None, None, None)] * 9
    rows = [row for turns in chats.values() for row in turns] + [
        (None, 0, "user", "Of no conversation.")
    ]
    summary_df = repair_conversations(create_turns_df(rows)).summary(
        expected=create_df("conv_id int", zip([*chats, 0, None]))
    )
    assert_same_rows(
        summary_df,
        [
            (n, *reference_summary([row[1:] for row in turns]))
            for n, turns in chats.items()
        ],
    )


def test_repair_preserves_turn_numbers_and_text():
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", "Why?"),
        (1, 3, "user", "Why?"),
        (1, 4, "user", "Because"),
        (2, -(2**63), "user", " "),
        (2, 2**63 - 1, "user", ""),
    ]
    repair = repair_conversations(create_turns_df(rows))
    assert collect_tuples(
        repair.turns()
        .orderBy("conv_id", "segment", "place")
        .select("turn", "role", "text")
    ) == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (2, "assistant", "Hello."),
        (3, "user", "Why?"),
        (4, "assistant", "Because"),
    ]
    assert_same_rows(
        repair.summary().select("gaps", "cost", "audit"),
        [(1, 8, "KIKKDR"), (None, 6, "DD")],
    )


def test_repair_handles_empty_input_and_rejects_zero_cost_edits():
    repair = repair_conversations(create_turns_df([]))
    assert repair.summary().collect() == repair.turns().collect() == []
    with pytest.raises(ValueError, match="positive cost"):
        repair_conversations(create_turns_df([]), EditCosts(insert=0))
