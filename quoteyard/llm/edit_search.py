"""Find the minimum-cost edits that make turns alternate, using depth-first branch-and-bound.

A well-formed conversation is either empty or an optional system turn followed by one or more
user/assistant pairs. A step lists the moves available from each state of that grammar. It
represents either one turn or a sequence of turns whose optimal edits are already known.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
KEEP, REROLE, DELETE, INSERT = "KRDI"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# The expected role and the resulting state, both indexed by the current state.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_BOUND_SPAN = 6


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but a truncated turn is penalized if retained."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("every edit costs something")


class Move(NamedTuple):
    """A state transition: its cost, its edits as one-letter codes, and the resulting state.

    Within a step, the ``audit`` strings of the moves from one state are prefix-free. Comparing
    paths by their concatenated audits is therefore the same as comparing them move by move.
    """

    cost: int
    audit: str
    state: int


Step = tuple[tuple[Move, ...], ...]


@lru_cache(maxsize=256)
def turn_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Return each state's moves, cheapest first, for a turn whose role starts with ``initial``.

    Redundant moves are omitted: an insertion before a deletion could equally come after it, and
    two consecutive insertions never help.
    """
    penalty = costs.truncated if fault == TRUNCATED else 0

    def keep_or_rerole(state: int) -> Move:
        cost, edit = (
            (0, KEEP) if initial == EXPECTED_ROLE[state][0] else (costs.rerole, REROLE)
        )
        return Move(cost + penalty, edit, NEXT_STATE[state])

    def build_moves(state: int) -> tuple[Move, ...]:
        moves = [Move(costs.delete, DELETE, state)]
        if fault not in (BLANK, DUPLICATE):
            cost, edit, end_state = keep_or_rerole(NEXT_STATE[state])
            moves += [
                keep_or_rerole(state),
                Move(costs.insert + cost, INSERT + edit, end_state),
            ]
            if state == START and initial == "s":
                moves.append(Move(penalty, KEEP, AFTER_SYSTEM))
        return tuple(sorted(moves))

    return tuple(map(build_moves, STATES))


@cache
def _build_final_step(goal: int | None, costs: EditCosts) -> Step:
    """Build a step that accepts only ``goal``, or inserts any missing turns if there is no goal."""
    if goal is not None:
        return tuple((Move(0, "", goal),) * (state == goal) for state in STATES)
    missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return tuple(
        (Move(n * costs.insert, n * INSERT, START),) for n in missing_turns.values()
    )


@lru_cache(maxsize=8)
def suffix_bounds(steps: tuple[Step, ...]) -> list[int]:
    """Return a lower bound on the remaining cost at each position, including the end.

    The bound relaxes the problem by splitting the suffix into short segments, each of which may
    start and end in any state.
    """
    bounds = [0] * (len(steps) + 1)
    for end in range(len(steps), 0, -1):
        min_costs = [0] * len(STATES)
        for start in reversed(range(max(end - _BOUND_SPAN, 0), end)):
            min_costs = [
                min(cost + min_costs[next_state] for cost, _, next_state in moves)
                for moves in steps[start]
            ]
            bounds[start] = max(bounds[start], min(min_costs) + bounds[end])
    return bounds


class EditPath(NamedTuple):
    """One move per step plus a terminating move, with their total cost and combined audit."""

    cost: int
    audit: str
    moves: tuple[Move, ...]


def find_min_cost_path(
    steps: Sequence[Step], entry: int, goal: int | None, costs: EditCosts
) -> EditPath | None:
    """Return the path to ``goal`` with the lowest ``(cost, audit)``, or ``None`` if there is none.

    Without a goal, any well-formed ending is accepted. A partial path is pruned if its lower bound
    cannot beat the incumbent, or if one at least as good has reached the same depth and state. The
    incumbent is therefore optimal once the stack is empty.
    """
    bounds = [*suffix_bounds(tuple(steps)), 0]
    steps = [*steps, _build_final_step(goal, costs)]
    # The states before the first user turn cannot be re-entered.
    max_state = goal if goal in (START, AFTER_SYSTEM) else AFTER_ASSISTANT
    best_prefixes: list[dict[int, tuple[int, str]]] = [{} for _ in steps]
    incumbent, stack = None, [(0, "", entry, ())]
    while stack:
        cost, audit, state, moves = stack.pop()
        depth = len(moves)
        if incumbent and (cost + bounds[depth], audit) >= incumbent[:2]:
            continue
        if depth == len(steps):
            incumbent = EditPath(cost, audit, moves)
        elif (
            state not in best_prefixes[depth]
            or (cost, audit) < best_prefixes[depth][state]
        ):
            best_prefixes[depth][state] = (cost, audit)
            stack += [
                (cost + move.cost, audit + move.audit, move.state, (*moves, move))
                for move in reversed(steps[depth][state])
                if move.state <= max_state
            ]
    return incumbent


def compose_steps(steps: Sequence[Step], costs: EditCosts) -> Step:
    """Collapse steps into one whose moves are the optimal paths between each pair of states.

    Each path's audit is replaced by a single digit that preserves its sort order.
    """

    def build_moves(entry: int) -> tuple[Move, ...]:
        paths = {goal: find_min_cost_path(steps, entry, goal, costs) for goal in STATES}
        ranked = sorted(
            (path.audit, path.cost, goal) for goal, path in paths.items() if path
        )
        return tuple(
            sorted(
                Move(cost, str(rank), goal)
                for rank, (_, cost, goal) in enumerate(ranked)
            )
        )

    return tuple(map(build_moves, STATES))
