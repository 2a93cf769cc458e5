"""Pure-Python reference implementations of conversation repair, by brute force and by dynamic programming."""

import hashlib
import re
from functools import cache
from itertools import product

INSERTABLE_ROLES = ("user", "assistant")


def normalize_turns(turns):
    """Return sorted (turn, role, text) tuples, handling nulls the same way as the operator."""
    rows = [(turn, role or "", text or "") for turn, role, text in turns]
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def find_faults(rows):
    for index, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in [row[1:] for row in rows[:index]]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def edits_of(row, fault):
    """Return the candidate edits for a turn as (cost, audit code, resulting turns) tuples."""
    _, role, text = row
    penalty = 3 * (fault == "truncated")
    retaining_edits = [
        (penalty, "K", ((role, text),)),
        *((3 + penalty, "R", ((new_role, text),)) for new_role in INSERTABLE_ROLES),
    ]
    return [(4, "D", ()), *([] if fault in ("blank", "duplicate") else retaining_edits)]


def repair_by_brute_force(rows):
    """Return the best (cost, audit, turns) by enumerating all edit scripts with up to two insertions per position."""
    role_sequences = [
        (),
        ("user",),
        ("assistant",),
        INSERTABLE_ROLES,
        INSERTABLE_ROLES[::-1],
    ]
    insertions = [
        (3 * len(roles), "I" * len(roles), tuple((role, "") for role in roles))
        for roles in role_sequences
    ]
    options_by_position = [
        insertions,
        *(
            options
            for edits in map(edits_of, rows, find_faults(rows))
            for options in (edits, insertions)
        ),
    ]
    edit_scripts = (tuple(zip(*script)) for script in product(*options_by_position))
    repairs = (
        (sum(costs), "".join(audits), sum(turns, ()))
        for costs, audits, turns in edit_scripts
    )
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in repair[2]))
    )


def repair_by_dynamic_programming(rows):
    """Return the best (cost, audit, turns) by memoizing the optimal suffix for each turn index and previous role."""
    edits = list(map(edits_of, rows, find_faults(rows)))

    @cache
    def repair_suffix(index, last_role, n_inserted):
        candidates = [(0, "", ())] if index == len(rows) and last_role in "^a" else []
        transitions = [
            (edit, index + 1, 0) for edit in (edits[index] if index < len(rows) else ())
        ]
        transitions += [
            ((3, "I", ((role, ""),)), index, n_inserted + 1)
            for role in INSERTABLE_ROLES
            if n_inserted < 2
        ]
        for (cost, audit, turns), *next_state in transitions:
            next_role = turns[0][0][:1] if turns else last_role
            is_legal = not turns or last_role + next_role in (
                "^s",
                "^u",
                "su",
                "ua",
                "au",
            )
            if is_legal and (
                suffix := repair_suffix(next_state[0], next_role, next_state[1])
            ):
                candidates.append(
                    (cost + suffix[0], audit + suffix[1], turns + suffix[2])
                )
        return min(candidates, default=None)

    for index in reversed(range(len(rows))):
        for last_role in "^sua":
            repair_suffix(index, last_role, 0)
    return repair_suffix(0, "^", 0)


def report(turns):
    """Return the expected report row for a conversation, excluding its ID."""
    rows = normalize_turns(turns)
    cost, audit, repaired_turns = repair_by_dynamic_programming(rows)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    faults = list(find_faults(rows))
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal_transitions = sum(
        previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
        for previous, current in zip(rows, rows[1:])
    )
    digest = hashlib.sha256(
        "\n".join(map(":".join, repaired_turns)).encode()
    ).hexdigest()
    return (
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_illegal_transitions,
        cost,
        audit,
        digest,
    )
