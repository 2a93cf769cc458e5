"""Minimum-cost conversation repair, computed as the minimum-weight derivation in a weighted hypergraph.

See Knuth, "A generalization of Dijkstra's algorithm" (1977). The role sequence of a valid conversation matches
`(s?(ua)+)?`, and a *state* tracks progress through that pattern. A *step* is a turn, a segment of consecutive
turns or the end of the conversation, and its *options* are the state transitions it allows.

    axioms      Through(i, p, q)  for each option of step i;  Reached(0, entry) with zero weight
    deduction   Reached(i, p), Through(i, p, q)  =>  Reached(i + 1, q)

A weight is a cost and an audit string of one-letter edit codes, compared in that order. The deduction adds costs
and concatenates audits. This never decreases the weight, and it preserves ordering because no audit of an item
is a prefix of another. An item's weight is therefore final once it is popped from the agenda (a priority queue).

Steps are serialized as short strings: a turn as one symbol, and a segment as the JSON list of its options.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, DONE = range(5)
# Cost per edit code (keep, relabel, delete, insert), and the penalty for retaining a truncated turn.
EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATION_COST = 3

# A turn is encoded as its role's initial if that is in `ROLE_INITIALS`, otherwise as `OTHER_ROLE`, and is uppercased
# if truncated. `UNUSABLE` marks a turn that must be deleted, and `END` marks the end of the conversation.
ROLE_INITIALS, OTHER_ROLE = ("s", "u", "a"), "o"
UNUSABLE, END = "-", "$"

_NEXT_STATE = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}


class Weight(NamedTuple):
    cost: int
    audit: str

    def then(self, other: "Weight") -> "Weight":
        return Weight(self.cost + other.cost, self.audit + other.audit)


class StepOption(NamedTuple):
    """A weighted state transition for one step."""

    entry: int
    exit: int
    weight: Weight


class ChartItem(NamedTuple):
    """A chart item asserting that the first `n_steps` steps can be repaired to end in `state`."""

    n_steps: int
    state: int


@lru_cache(maxsize=1 << 12)
def derive(
    steps: tuple[str, ...], entry: int = START, exit: int = DONE
) -> tuple[StepOption, ...]:
    """Return the option chosen at each step by the minimum-weight derivation from `entry` to `exit`."""
    item = ChartItem(len(steps), exit)
    chart = _find_min_weight_items(steps, entry, goal=item)
    path = []
    while item.n_steps:
        path.append(chart[item][1])
        item = ChartItem(item.n_steps - 1, path[-1].entry)
    return tuple(reversed(path))


@lru_cache(maxsize=1 << 8)
def summarise(steps: tuple[str, ...]) -> str:
    """Collapse a segment into one step whose options are its minimum-weight derivations between each pair of states.

    Each audit is replaced by a single letter encoding its sort rank. This preserves the ordering of derivations
    while keeping the size of the step independent of the segment's length.
    """
    options = [
        StepOption(entry, item.state, weight)
        for entry in _NEXT_STATE
        for item, (weight, _) in _find_min_weight_items(steps, entry).items()
        if item.n_steps == len(steps)
    ]
    audits = sorted({option.weight.audit for option in options})
    return json.dumps(
        [
            [entry, exit, cost, chr(ord("a") + audits.index(audit))]
            for entry, exit, (cost, audit) in options
        ]
    )


def _find_min_weight_items(
    steps: Sequence[str], entry: int, goal: ChartItem | None = None
) -> dict[ChartItem, tuple[Weight, StepOption]]:
    """Return the items finalized up to and including `goal`, each mapped to its weight and backpointer option."""
    chart = {}
    agenda = [(Weight(0, ""), ChartItem(0, entry), None)]
    while agenda and goal not in chart:
        weight, item, backpointer = heapq.heappop(agenda)
        if item in chart:
            continue
        chart[item] = weight, backpointer
        for option in (
            _options(steps[item.n_steps])[item.state]
            if item.n_steps < len(steps)
            else ()
        ):
            next_item = ChartItem(item.n_steps + 1, option.exit)
            if next_item not in chart:
                heapq.heappush(agenda, (weight.then(option.weight), next_item, option))
    return chart


@lru_cache(maxsize=1 << 12)
def _options(step: str) -> dict[int, list[StepOption]]:
    """Return a step's options grouped by entry state."""
    raw_options = json.loads(step) if len(step) > 1 else _candidate_edits(step)
    options_by_entry = defaultdict(list)
    for entry, exit, cost, audit in raw_options:
        options_by_entry[entry].append(StepOption(entry, exit, Weight(cost, audit)))
    return options_by_entry


def _candidate_edits(symbol: str) -> Iterator[tuple[int, int, int, str]]:
    """Yield each edit of a turn, with and without a preceding insertion. Consecutive insertions are never optimal."""
    for entry in _NEXT_STATE:
        for state, insertion in ((entry, ""), (_expected_next_state(entry), "I")):
            for exit, edit in _edits_without_insertion(symbol, state):
                penalty = TRUNCATION_COST if symbol.isupper() and edit != "D" else 0
                yield entry, exit, sum(
                    EDIT_COSTS[code] for code in insertion + edit
                ) + penalty, insertion + edit


def _edits_without_insertion(symbol: str, state: int) -> Iterator[tuple[int, str]]:
    if symbol == END:
        if state in (START, ASSISTANT):
            yield DONE, ""
        return
    yield state, "D"
    if symbol != UNUSABLE:
        yield _expected_next_state(state), "R"
    if symbol.lower() in _NEXT_STATE[state]:
        yield _NEXT_STATE[state][symbol.lower()], "K"


def _expected_next_state(state: int) -> int:
    """Return the state reached by inserting or relabeling the next turn; an edit can assign only one role."""
    return ASSISTANT if state == USER else USER
