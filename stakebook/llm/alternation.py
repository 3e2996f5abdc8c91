"""Find the minimum-cost edits that make a conversation's roles alternate, in linear space.

A valid conversation is an optional system turn followed by user/assistant pairs, which a
four-state automaton recognizes. Each row is a *step*: the state transitions allowed by editing
that row. Following Hirschberg (1975), costs are computed forward and backward to the middle step,
the best midpoint state is chosen, and both halves are solved recursively.

An edit script (``audit``) has one letter per edit: D (delete), I (insert), K (keep) or R (reassign
the role). Ties in cost go to the lexicographically smallest script. Full scripts are never built
for comparison; transitions and cost vectors are kept in script order instead.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

START, BRIEFED, ASKED, ANSWERED = STATES = range(4)

EDIT_COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATION_COST = 3

# A *shape* encodes one symbol per row: "s" (system), "u" (user), "a" (assistant) or "o" (other),
# uppercased if the text is truncated. This symbol instead marks a row that must be deleted.
FORCED_DELETE = "-"


class Transition(NamedTuple):
    before: int
    after: int
    cost: int
    audit: str = ""


class Edit(NamedTuple):
    """One edit. ``row`` is zero-based (None for inserts); ``role`` is None unless newly assigned."""

    letter: str
    row: int | None
    role: str | None
    cost: int


Step = Sequence[Transition]

_CLOSING_TRANSITIONS = (
    Transition(START, ANSWERED, 0),
    Transition(ANSWERED, ANSWERED, 0),
    Transition(ASKED, ANSWERED, EDIT_COSTS["I"], "I"),
    Transition(BRIEFED, ANSWERED, 2 * EDIT_COSTS["I"], "II"),
)


def _get_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _edit_cost(op: str, symbol: str) -> int:
    return EDIT_COSTS[op] + TRUNCATION_COST * (op in "KR" and symbol.isupper())


@cache
def row_step(symbol: str) -> Step:
    """Return the transitions for one row, each with at most one insert before the row.

    A second insert would only return to the same turn, and an insert before a deleted row sorts
    later than the same insert after it.
    """
    transitions = [(state, state, "D") for state in STATES]
    if symbol.lower() == "s":
        transitions.append((START, BRIEFED, "K"))
    for state in STATES if symbol != FORCED_DELETE else ():
        for prefix, state_after_prefix in (
            ("", state),
            ("I", _get_expected_turn(state)[1]),
        ):
            role, target = _get_expected_turn(state_after_prefix)
            transitions.append(
                (state, target, prefix + ("K" if role[0] == symbol.lower() else "R"))
            )
    return tuple(
        Transition(source, target, sum(_edit_cost(op, symbol) for op in script), script)
        for source, target, script in sorted(
            transitions, key=lambda transition: transition[2]
        )
    )


def _compute_forward_costs(steps: Sequence[Step], first: int) -> dict[int, int]:
    """Return the minimum cost from ``first`` to each reachable state, ordered by edit script."""
    costs = {first: 0}
    for step in steps:
        next_costs = {}
        for state, path_cost in costs.items():
            for source, target, cost, _ in step:
                if source == state and path_cost + cost < next_costs.get(
                    target, math.inf
                ):
                    next_costs.pop(target, None)
                    next_costs[target] = path_cost + cost
        costs = next_costs
    return costs


def _compute_backward_costs(steps: Sequence[Step], last: int) -> list[float]:
    """Return the minimum cost from each state to ``last``."""
    costs = [0 if state == last else math.inf for state in STATES]
    for step in reversed(steps):
        prev_costs = [math.inf for _ in STATES]
        for source, target, cost, _ in step:
            prev_costs[source] = min(prev_costs[source], cost + costs[target])
        costs = prev_costs
    return costs


def crossings(
    steps: Sequence[Step], first: int, last: int
) -> Iterator[tuple[int, int]]:
    """Yield the states before and after each step on the optimal path from ``first`` to ``last``."""
    if len(steps) == 1:
        yield first, last
        return
    head = steps[: len(steps) // 2]
    tail = steps[len(steps) // 2 :]
    forward_costs = _compute_forward_costs(head, first)
    backward_costs = _compute_backward_costs(tail, last)
    middle = min(
        forward_costs, key=lambda state: forward_costs[state] + backward_costs[state]
    )
    yield from crossings(head, first, middle)
    yield from crossings(tail, middle, last)


def combined(steps: Sequence[Step]) -> Step:
    """Compose several steps into one, keeping the minimum-cost transition for each state pair."""
    return [
        Transition(first, *target_and_cost)
        for first in STATES
        for target_and_cost in _compute_forward_costs(steps, first).items()
    ]


def build_steps(shape: str, closes: bool) -> list[Step]:
    """Build one step per row, plus a step of closing inserts if the rows end the conversation."""
    return [*map(row_step, shape), *[_CLOSING_TRANSITIONS] * closes]


def cheapest_edits(
    shape: str, closes: bool = True, first: int = START, last: int = ANSWERED
) -> list[Edit]:
    """Return the minimum-cost edits for a conversation, or for a segment between two states."""
    steps, edits = build_steps(shape, closes), []
    for row, (state, target) in enumerate(crossings(steps, first, last)):
        _, script = min(
            (t.cost, t.audit) for t in steps[row] if t[:2] == (state, target)
        )
        for op in script:
            role, state = _get_expected_turn(state)
            edits.append(
                Edit(
                    op,
                    None if op == "I" else row,
                    role if op in "IR" else None,
                    _edit_cost(op, shape[row : row + 1]),
                )
            )
    return edits
