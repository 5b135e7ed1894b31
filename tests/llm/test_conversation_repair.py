"""Tests for conversation repair. All conversations in this file are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteyard.llm import conversation_repair, queries
from quoteyard.llm.conversation_repair import ConversationRepair
from quoteyard.llm.edit_search import (
    START,
    EditCosts,
    find_min_cost_path,
    suffix_bounds,
    turn_step,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import frame, values

COSTS = EditCosts()
INSERTIONS = [(0, "", ""), (5, "I", "u"), (5, "I", "a")]
TURNS = st.tuples(
    st.sampled_from("suax"), st.sampled_from([None, None, "blank", "truncated"])
)


def choices(role_initial, fault):
    """Return the candidate edits for one turn as ``(cost, audit, resulting role initials)``."""
    penalty = 5 * (fault == "truncated")
    retaining_edits = [
        (penalty, "K", role_initial),
        (1 + penalty, "R", "u"),
        (1 + penalty, "R", "a"),
    ]
    return [(2, "D", "")] + retaining_edits * (fault not in ("blank", "duplicate"))


def joined(*edits):
    costs, audits, initials = zip(*edits)
    return sum(costs), "".join(audits), "".join(initials)


def brute_force_edit_script(turns):
    slots = [slot for turn in turns for slot in (INSERTIONS, choices(*turn))]
    scripts = (joined(*edits) for edits in product(*slots, INSERTIONS, INSERTIONS))
    return min(script for script in scripts if re.fullmatch("(s?(ua)+)?", script[2]))


def dynamic_programming_edit_script(turns):
    """Find the minimum-cost edit script, keeping the best prefix per last role after each turn."""
    best = [(0, "", "")]
    for turn in turns:
        candidates = sorted(
            map(joined, *zip(*product(best, INSERTIONS, choices(*turn)))), reverse=True
        )
        best = {
            s[2][-1:]: s for s in candidates if re.fullmatch("s?(ua)*u?", s[2])
        }.values()
    complete_scripts = map(joined, *zip(*product(best, INSERTIONS)))
    return min(
        script for script in complete_scripts if re.fullmatch("(s?(ua)+)?", script[2])
    )


def reference_report(rows):
    """Compute the expected report for the ``(turn, role, text)`` rows of one conversation."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row))
    messages = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}

    def detect_fault(position, role, text):
        if not (trimmed := text.rstrip(" \t\n\x0b\x0c\r")):
            return "blank"
        if (role, text) in messages[:position]:
            return "duplicate"
        return None if trimmed[-1] in ".!?" else "truncated"

    turns = [
        (message[0][:1] or "?", detect_fault(position, *message))
        for position, message in enumerate(messages)
    ]
    cost, audit, initials = dynamic_programming_edit_script(turns)
    lines = []
    message_iter = iter(messages)
    fault_counts = Counter(fault for _, fault in turns)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(message_iter)
        if edit != "D":
            role = (
                role
                if edit == "K"
                else {"u": "user", "a": "assistant"}[initials[len(lines)]]
            )
            lines.append(f"{role}:{text}")
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *[fault_counts[name] for name in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def conversations(turns_by_id):
    columns = ("conv_id", "turn", "role", "text")
    rows = [
        dict(zip(columns, (conv_id, *row)))
        for conv_id, turns in turns_by_id.items()
        for row in turns
    ]
    random.Random(0).shuffle(rows)
    df = frame("conv_id bigint, turn bigint, role string, text string", rows)
    conflicting_columns = (
        *CONFLICTING_COLUMN_NAMES,
        "fault",
        "position",
        "block",
        "step",
    )
    return df.selectExpr("*", *[f"'other' AS {name}" for name in conflicting_columns])


def make_noisy_conversation(seed, length):
    rng, rows = random.Random(seed), []
    for turn in range(length):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 9 + ["user", "system", "tool", None]
        )
        text = rng.choice(
            [f"{turn}. \n"] * 9 + [f"{turn} é", "Yes!", "\t", "?\xa0", None]
        )
        rows += [(rng.choice([turn] * 20 + [None, 3]), role, text)] * rng.choice(
            [0, 1, 1, 1, 2]
        )
    return rows


@settings(deadline=None, max_examples=30)
@given(st.lists(TURNS, max_size=3))
def test_search_finds_min_cost_edit_script(turns):
    path = find_min_cost_path(
        [turn_step(*turn, COSTS) for turn in turns], START, None, COSTS
    )
    assert (
        path[:2]
        == brute_force_edit_script(turns)[:2]
        == dynamic_programming_edit_script(turns)[:2]
    )


@settings(deadline=None)
@given(st.lists(TURNS, max_size=40))
def test_bounds_and_dominance_never_prune_optimal_path(turns):
    steps = tuple(turn_step(*turn, COSTS) for turn in turns)
    path = find_min_cost_path(steps, START, None, COSTS)
    assert path[:2] == dynamic_programming_edit_script(turns)[:2]
    for depth, bound in enumerate(suffix_bounds(steps)):
        assert bound <= sum(move.cost for move in path.moves[depth:])


def test_edits_match_hand_computed_example():
    messages = [
        ("system", "Be brief."),
        *[("user", "Hi?")] * 2,
        ("user", "Hello."),
        ("user", "And"),
    ]
    df = conversations({7: [(n, *message) for n, message in enumerate(messages)]})
    assert values(ConversationRepair(df).edits().drop("conv_id", "text", "turn")) == [
        (0, "K", 0, "system", "system", None),
        (1, "K", 0, "user", "user", None),
        (2, "D", 2, None, "user", "duplicate"),
        (3, "R", 1, "assistant", "user", None),
        (4, "D", 2, None, "user", "truncated"),
    ]
    repaired = ConversationRepair(
        df, EditCosts(rerole=9, delete=99, truncated=0)
    ).conversations()
    # Scripts ending in IKR and RKI tie on cost; IKR wins because it sorts first.
    assert values(repaired, "position", "role", "text")[2:] == [
        (3, "assistant", ""),
        (4, "user", "Hello."),
        (5, "assistant", "And"),
    ]


@pytest.mark.parametrize(("block", "longest"), [(64, 300), (16, 700)])
def test_report_matches_reference_for_any_block_size(monkeypatch, block, longest):
    monkeypatch.setattr(conversation_repair, "BLOCK_STEPS", block)
    turns_by_id = {n: make_noisy_conversation(n, n % 14) for n in range(300)}
    turns_by_id |= {
        None: make_noisy_conversation(-1, longest),
        -2: make_noisy_conversation(-2, 90),
    }
    turns_by_id |= {
        -3: [(1, "user", "Again.")] * 150,
        -4: [(None, "user", "long " * 400_000 + ".")],
    }
    report = values(ConversationRepair(conversations(turns_by_id)).report())
    expected = {
        conv_id: reference_report(rows) for conv_id, rows in turns_by_id.items() if rows
    }
    assert (
        len(report) == len(expected) and {row[0]: row[1:] for row in report} == expected
    )


def test_repaired_sample_conversations_are_well_formed(spark, data_dir):
    initials = {}
    for conv_id, _, role, _ in values(queries.repaired_conversations(spark, data_dir)):
        initials[conv_id] = initials.get(conv_id, "") + role[0]
    assert initials and all(
        re.fullmatch("s?(ua)+", roles) for roles in initials.values()
    )


def test_empty_input():
    assert ConversationRepair(conversations({})).report().count() == 0
