"""Reference implementation of conversation repair: searches edit sequences without an automaton."""

import hashlib
import heapq
import re
from collections.abc import Iterable, Sequence
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"


def detect_faults(rows: Sequence[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in rows:
        if not text.strip(WHITESPACE):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_best_repair(rows: Sequence[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns of the minimum-cost repair.

    Uses uniform-cost search, breaking ties lexicographically by audit string.
    """
    faults = detect_faults(rows)
    queue, visited = [(0, "", (), 0)], set()
    while True:
        cost, audit, turns, position = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        # Valid continuations depend only on the last role, so (position, last role) is the state.
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        edits = [(3, "I", [(role, "")], 0) for role in ("user", "assistant")]
        if position < len(rows):
            _, original_role, text = rows[position]
            edits.append((4, "D", [], 1))
            if faults[position] in (None, "truncated"):
                penalty = 3 * bool(faults[position])
                edits.append((penalty, "K", [(original_role, text)], 1))
                edits += [
                    (3 + penalty, "R", [(role, text)], 1)
                    for role in ("user", "assistant")
                ]
        for edit_cost, op_code, new_turns, consumed in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op_code,
                    (*turns, *new_turns),
                    position + consumed,
                ),
            )


def sort_turns(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort ``turn, role, text`` rows by turn (nulls first), then by role and text."""
    filled_rows = ((turn, role or "", text or "") for turn, role, text in rows)
    return sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def reference_report(conv_id: int | None, rows: Iterable[Sequence]) -> tuple:
    rows = sort_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    faults = detect_faults(rows)
    cost, audit, turns = find_best_repair(rows)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
