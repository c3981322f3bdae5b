"""Minimum-cost edits that make roles alternate, using Hirschberg's algorithm (CACM, 1975) on a four-state automaton.

The automaton accepts role initials matching ``(s?(ua)+)?``. A conversation is encoded as one *symbol* per turn: its
role's initial (``o`` for anything other than s, u and a), uppercased if the turn is truncated, or ``DOOMED`` if it must
be deleted. ``END`` terminates the sequence. An *audit* string has one letter per edit: Delete, Insert, Keep or Rerole.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from math import inf
from typing import NamedTuple

START, PROMPTED, ASKED, ANSWERED = STATES = range(4)
DOOMED, END = "-", "$"
_TRANSITIONS = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}


class EditCosts(NamedTuple):
    """The cost of each edit; keeping a turn is free. ``truncated`` is a penalty for each truncated turn retained."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Move(NamedTuple):
    """A state transition over one or more turns. Labels of moves from the same state sort in audit string order."""

    source: int
    target: int
    cost: int
    label: str


class EditScript(NamedTuple):
    audit: str
    cost: int
    origins: list[int]
    """The original index of each repaired turn, or -1 if it was inserted."""
    roles: list[str | None]
    """The new role of each repaired turn, or None if it is unchanged."""


Step = Sequence[Move]


def steps_by_symbol(costs: EditCosts) -> dict[str, Step]:
    return {symbol: _build_step(symbol, costs) for symbol in f"suaoSUAO{DOOMED}{END}"}


def edit_script(
    steps: Mapping[str, Step], symbols: str, source: int, target: int
) -> EditScript:
    """Return the minimum-cost edit script from ``source`` to ``target``.

    Ties are broken by the lexicographically smallest audit string. ``END`` transitions back to ``START``.
    """
    origins, roles = [], []
    moves = list(
        find_min_cost_moves([steps[symbol] for symbol in symbols], source, target)
    )
    for index, (symbol, move) in enumerate(zip(symbols, moves)):
        state = move.source
        for edit in move.label.removesuffix("D"):
            origins.append(-1 if edit == "I" else index)
            roles.append(None if edit == "K" else _expected_role(state))
            state = (
                _TRANSITIONS[state, symbol.lower()]
                if edit == "K"
                else _state_after_expected_role(state)
            )
    return EditScript(
        "".join(move.label for move in moves),
        sum(move.cost for move in moves),
        origins,
        roles,
    )


def compose_steps(steps: Mapping[str, Step], symbols: str) -> list[Move]:
    """Compose a sequence of turns into a single equivalent step, keeping the best move for each pair of states."""
    return [
        Move(source, target, cost, str(rank))
        for source in STATES
        for target, (cost, rank) in _forward_pass(
            map(steps.get, symbols), source
        ).items()
    ]


def find_min_cost_moves(
    steps: Sequence[Step], source: int, target: int
) -> Iterator[Move]:
    """Yield one move per step along the minimum-cost path.

    Each split needs only two cost vectors, forward and backward, which determine the state at the midpoint.
    """
    if len(steps) == 1:
        yield min(
            move for move in steps[0] if (move.source, move.target) == (source, target)
        )
        return
    mid = len(steps) // 2
    forward = _forward_pass(steps[:mid], source)
    backward = _backward_pass(steps[mid:], target)
    # No first-half audit string is a prefix of another, so the smallest one gives the smallest full audit string.
    _, _, mid_state = min(
        (cost + backward.get(state, inf), rank, state)
        for state, (cost, rank) in forward.items()
    )
    yield from find_min_cost_moves(steps[:mid], source, mid_state)
    yield from find_min_cost_moves(steps[mid:], mid_state, target)


def _forward_pass(steps: Iterable[Step], source: int) -> dict[int, tuple[int, int]]:
    """Return the minimum cost to reach each state and the rank of that path's audit string across all states."""
    reachable = {source: (0, 0)}
    for step in steps:
        best = {}
        for from_state, to_state, cost, label in step:
            if from_state in reachable:
                path_cost, rank = reachable[from_state]
                candidate = path_cost + cost, rank, label
                best[to_state] = min(candidate, best.get(to_state, candidate))
        ranked_states = sorted(best, key=lambda state: best[state][1:])
        reachable = {
            state: (best[state][0], rank) for rank, state in enumerate(ranked_states)
        }
    return reachable


def _backward_pass(steps: Sequence[Step], target: int) -> dict[int, int]:
    """Return the minimum cost from each state to ``target``."""
    remaining_costs = {target: 0}
    for step in reversed(steps):
        next_costs, remaining_costs = remaining_costs, {}
        for from_state, to_state, cost, _ in step:
            if to_state in next_costs:
                remaining_costs[from_state] = min(
                    cost + next_costs[to_state], remaining_costs.get(from_state, inf)
                )
    return remaining_costs


def _build_step(symbol: str, costs: EditCosts) -> Step:
    """Return the best moves that optionally insert turns and then consume ``symbol``.

    Two insertions are enough to cover every state reachable by insertion.
    """
    best = {}
    for source in STATES:
        state = source
        for n_inserts in range(3):
            for target, cost, edit in _candidate_edits(symbol, state, costs):
                move = Move(
                    source,
                    target,
                    n_inserts * costs.insert + cost,
                    "I" * n_inserts + edit,
                )
                best[source, target] = min(move, best.get((source, target), move))
            state = _state_after_expected_role(state)
    return tuple(best.values())


def _candidate_edits(
    symbol: str, state: int, costs: EditCosts
) -> Iterator[tuple[int, int, str]]:
    if symbol == END:
        if state in (START, ANSWERED):
            yield START, 0, ""
        return
    yield state, costs.delete, "D"
    if symbol != DOOMED:
        truncation_penalty = costs.truncated * symbol.isupper()
        yield _state_after_expected_role(state), costs.rerole + truncation_penalty, "R"
        if (state, symbol.lower()) in _TRANSITIONS:
            yield _TRANSITIONS[state, symbol.lower()], truncation_penalty, "K"


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _state_after_expected_role(state: int) -> int:
    return _TRANSITIONS[state, _expected_role(state)[0]]
