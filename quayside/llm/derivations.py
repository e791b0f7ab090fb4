"""Minimum-cost repair of a conversation's roles, using Knuth's agenda algorithm (1977).

An item ``(position, state)`` means that the turns before ``position`` can be edited to leave the
conversation in ``state``. A deduction, or transition, extends an item with a span starting there
(a single edit or the complete repair of a segment of turns) to derive the item at the span's end.

The weight of a derivation is ``(cost, audit)``; each deduction adds to the cost and appends to the
audit. This weight function is superior in Knuth's sense: its output is never less than its input.
It is also monotone, because an audit can only have another audit of the same item as a prefix if it
costs more. The first derivation of an item popped from the agenda therefore has minimum weight.

This module sees only a conversation's shape: one symbol per turn, followed by ``END``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heappop, heappush
from operator import itemgetter
from typing import NamedTuple

# A state is the first letter of the most recent role, or the start or end marker.
START = "^"
SYSTEM = "s"
USER = "u"
ASSISTANT = "a"
END = "$"
NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
STATES = (*NEXT_ROLE, END)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# A turn is encoded as the first letter of its role or ``OTHER``, uppercased if it is truncated.
# Turns that must be deleted are encoded as ``UNUSABLE``.
OTHER, UNUSABLE = "o", "x"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

Item = tuple[int, str]
Deduction = tuple[int, str, Item]


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Span(NamedTuple):
    """A minimum-cost path from state ``entry``; ``route`` holds the state after each part."""

    entry: str
    route: str
    cost: int


def find_min_cost_paths(
    entry: str,
    length: int,
    exit_states: Sequence[str],
    get_transitions: Callable[..., Iterable[Deduction]],
) -> Iterator[tuple[int, str, str]]:
    """Yield the cost, audit and state of each goal ``(length, exit)`` reachable from ``(0, entry)``."""
    agenda, visited = [(0, "", (0, entry))], set()
    goals = {(length, state) for state in exit_states}
    while agenda and not goals <= visited:
        cost, audit, item = heappop(agenda)
        if item in visited:
            continue
        visited.add(item)
        position, state = item
        if item in goals:
            yield cost, audit, state
        elif position < length:
            for step_cost, edits, next_item in get_transitions(position, state):
                if next_item not in visited:
                    heappush(agenda, (cost + step_cost, audit + edits, next_item))


def _edit_transitions(
    shape: str, costs: EditCosts
) -> Callable[[int, str], Iterator[Deduction]]:
    """Build the transition function for single edits. Insertions always precede a symbol."""

    def get_transitions(position: int, state: str) -> Iterator[Deduction]:
        symbol = shape[position]
        expected_role = NEXT_ROLE[state]
        yield costs.insert, INSERT, (position, expected_role)
        if symbol == END:
            if state in (START, ASSISTANT):
                yield 0, "", (position + 1, END)
            return
        yield costs.delete, DELETE, (position + 1, state)
        if symbol != UNUSABLE:
            role = symbol.lower()
            penalty = costs.truncated * symbol.isupper()
            if role == expected_role or (role, state) == (SYSTEM, START):
                yield penalty, KEEP, (position + 1, role)
            if role != expected_role:
                yield penalty + costs.rerole, REROLE, (position + 1, expected_role)

    return get_transitions


def compute_spans(shape: str, costs: EditCosts) -> list[Span]:
    """Return a part's minimum-cost span for each reachable pair of states, sorted by audit."""
    paths = [
        (audit, Span(entry, state, cost))
        for entry in NEXT_ROLE
        for cost, audit, state in find_min_cost_paths(
            entry, len(shape), STATES, _edit_transitions(shape, costs)
        )
    ]
    return [span for _, span in sorted(paths, key=itemgetter(0))]


def compose_spans(segments: Sequence[Sequence[Span]]) -> list[Span]:
    """Compose the spans of consecutive segments into end-to-end spans, sorted by audit.

    A span's rank in its list substitutes for its audit, since only the order of audits matters.
    """

    def get_transitions(position: int, state: str) -> Iterator[Deduction]:
        for rank, span in enumerate(segments[position]):
            if span.entry == state:
                yield span.cost, chr(rank), (position + 1, span.route[-1])

    def build_route(ranks: str) -> str:
        return "".join(spans[ord(rank)].route for spans, rank in zip(segments, ranks))

    paths = [
        (ranks, Span(entry, build_route(ranks), cost))
        for entry in NEXT_ROLE
        for cost, ranks, _ in find_min_cost_paths(
            entry, len(segments), STATES, get_transitions
        )
    ]
    return [span for _, span in sorted(paths, key=itemgetter(0))]


def find_min_cost_repair(
    shape: str, entry: str, goal: str, costs: EditCosts
) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit and turns of the minimum-cost repair from ``entry`` to ``goal``.

    Each turn is a tuple of its original position (None if inserted) and new role (None if kept).
    """
    [(cost, audit, _)] = find_min_cost_paths(
        entry, len(shape), [goal], _edit_transitions(shape, costs)
    )
    turns, position, state = [], 0, entry
    for edit in audit:
        if edit == KEEP:
            state = shape[position].lower()
            turns.append((position, None))
        elif edit != DELETE:
            state = NEXT_ROLE[state]
            turns.append((position if edit == REROLE else None, ROLES[state]))
        position += edit != INSERT
    return cost, audit, turns
