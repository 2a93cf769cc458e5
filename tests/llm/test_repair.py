"""Tests for conversation repair. All turns are synthetic, and most are intentionally malformed."""

import random

from metricframe.llm import agenda
from metricframe.llm.repair import repair_conversations
from tests.llm import plain_repair

ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "tool",
    "admin",
    "User",
    "",
    None,
]
TEXTS = [None, "", " \t\n\v", "Same.", "Same.", " ", "Cut", "Oui ! \n", "😀?"]


def conversation(rng, n_turns):
    def random_text(n):
        return rng.choice([rng.choice(TEXTS), f"Turn {n}.", f"Turn {n}!", f"Turn {n}"])

    turns = [
        (rng.choice([n, n, n, n - 1, 2 * n, None]), rng.choice(ROLES), random_text(n))
        for n in range(n_turns)
    ]
    return turns + rng.choices(turns, k=n_turns // 5)


def encode_turns(rows):
    initials = [
        role[:1] if role[:1] in agenda.ROLE_INITIALS else agenda.OTHER_ROLE
        for _, role, _ in rows
    ]
    initials_with_faults = zip(initials, plain_repair.find_faults(rows))
    return (
        *(
            {None: s, "truncated": s.upper()}.get(fault, agenda.UNUSABLE)
            for s, fault in initials_with_faults
        ),
        agenda.END,
    )


def weight(options):
    return sum(option.weight.cost for option in options), "".join(
        option.weight.audit for option in options
    )


def test_agenda_finds_optimal_edit_script():
    rng = random.Random(0)
    for _ in range(40):
        rows = plain_repair.normalize_turns(conversation(rng, rng.randrange(4)))
        assert plain_repair.repair_by_brute_force(
            rows
        ) == plain_repair.repair_by_dynamic_programming(rows)
    for _ in range(2000):
        rows = plain_repair.normalize_turns(conversation(rng, rng.randrange(12)))
        assert (
            weight(agenda.derive(encode_turns(rows)))
            == plain_repair.repair_by_dynamic_programming(rows)[:2]
        )


def test_segmented_derivation_matches_full_derivation():
    rng = random.Random(1)
    for _ in range(500):
        steps, segment_size = (
            *rng.choices("uuuaaasoUAS-", k=rng.randrange(30)),
            agenda.END,
        ), rng.randint(1, 5)
        segments = [
            steps[start : start + segment_size]
            for start in range(0, len(steps), segment_size)
        ]
        bounds = agenda.derive(tuple(map(agenda.summarise, segments)))
        derivations = (
            agenda.derive(segment, bound.entry, bound.exit)
            for segment, bound in zip(segments, bounds)
        )
        assert sum(derivations, ()) == agenda.derive(steps)


def assert_repair_matches_reference(table, conversations, **options):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(2).shuffle(rows)
    repair = repair_conversations(table("conversations", rows), **options)
    reports = repair.report().collect()
    assert len(reports) == len(conversations)
    assert {row[0]: row[1:] for row in reports} == {
        conv_id: plain_repair.report(turns) for conv_id, turns in conversations.items()
    }
    return repair


def test_malformed_conversations_match_reference(table):
    rng = random.Random(3)
    conversations = {
        conv_id: conversation(rng, rng.randint(1, 9)) for conv_id in (None, *range(200))
    }
    conversations[-1] = [(0, "user", "long " * 400_000 + ".")] * 2
    turns = (
        assert_repair_matches_reference(table, conversations)
        .turns()
        .orderBy("place")
        .collect()
    )
    for conv_id, input_turns in conversations.items():
        repaired = tuple(
            (turn.role, turn.text) for turn in turns if turn.conv_id == conv_id
        )
        assert (
            repaired
            == plain_repair.repair_by_dynamic_programming(
                plain_repair.normalize_turns(input_turns)
            )[2]
        )


def test_long_conversations_are_segmented_and_repaired_at_minimum_cost(
    table, tiny_groups
):
    rng = random.Random(4)
    conversations = {
        conv_id: conversation(rng, n)
        for conv_id, n in [(None, 120), (1, 30), (2, 9), (3, 5), (4, 1)]
    }
    conversations[5] = [(n // 3, "user", "Again.") for n in range(60)] + [
        (30, "assistant", "Enough.")
    ]
    segments_df = assert_repair_matches_reference(
        table, conversations, segment_turns=5
    ).segments
    assert segments_df.selectExpr("max(size(entries))").first()[0] <= 6


def test_repair_matches_hand_computed_example(table):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi."),
        (1, "user", "Hi."),
        (4, "user", "Hello!"),
        (5, "user", "And"),
    ]
    repair = assert_repair_matches_reference(table, {7: turns})
    assert repair.report().first()[1:8] == (2, 0, 1, 1, 3, 11, "KKDRD")
    assert [turn[2:] for turn in sorted(repair.turns().collect())] == [
        ("system", "Be brief.", "K", 0),
        ("user", "Hi.", "K", 1),
        ("assistant", "Hello!", "R", 4),
    ]


def test_empty_input_returns_no_rows(table):
    assert assert_repair_matches_reference(table, {}).turns().count() == 0
