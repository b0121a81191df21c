"""Test conversation repair against a brute-force edit search. All conversations are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm import conversation_repair
from evenkeel.llm.conversation_repair import (
    EditCosts,
    repair_conversations,
    transcript_digests,
)
from evenkeel.llm.edit_search import Move, cheapest_route
from evenkeel.llm.tables import SCHEMAS
from evenkeel.operators.ordering import running_totals
from evenkeel.sources.tables import create_local_table
from tests.llm.corpus import collect_by_id

ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
]
TEXTS = ["Hi.", "Why?", "No! \n", "and then", "a. b", "é. ", "", " \t\v", None]


def find_turn_errors(turns: list[tuple]) -> list[str | None]:
    errors, seen = [], set()
    for role, text in turns:
        stripped = (text or "").strip(" \t\n\v\f\r")
        checks = (
            not stripped,
            (role, text) in seen,
            not stripped.endswith((".", "!", "?")),
        )
        errors.append(
            next(itertools.compress(("blank", "duplicate", "truncated"), checks), None)
        )
        seen.add((role, text))
    return errors


def brute_force_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Search edit sequences by cost, then audit string, until one yields a valid conversation."""
    errors = find_turn_errors(turns)
    heap = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, position, role_initials, repaired_turns = heapq.heappop(heap)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired_turns
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-2:]) in visited
        ):
            continue
        visited.add((position, role_initials[-2:]))
        candidates = [
            (costs.insert, "I", [(role, "")]) for role in ("user", "assistant")
        ]
        if position < len(turns):
            penalty, text = (
                costs.truncated * (errors[position] == "truncated"),
                turns[position][1],
            )
            candidates.append((costs.delete, "D", []))
            if errors[position] in (None, "truncated"):
                candidates.append((penalty, "K", [turns[position]]))
                candidates += [
                    (costs.rerole + penalty, "R", [(r, text)])
                    for r in ("user", "assistant")
                ]
        for edit_cost, edit, added_turns in candidates:
            next_initials = role_initials + "".join(
                (role or "?")[0] for role, _ in added_turns
            )
            next_position = position + (edit != "I")
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    next_position,
                    next_initials,
                    (*repaired_turns, *added_turns),
                ),
            )


def compute_expected_repairs(rows: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    """Map each conversation ID to its expected report row and repaired turns."""
    conversations, results = defaultdict(list), {}
    for row in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[1:4]]
    ):
        conversations[row[0]].append(row[1:4])
    for conv_id, conversation in conversations.items():
        turn_numbers, turns = {row[0] for row in conversation} - {None}, [
            row[1:] for row in conversation
        ]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        error_counts = map(
            find_turn_errors(turns).count, ("blank", "duplicate", "truncated")
        )
        role_initials = [(role or "?")[0] for role, _ in turns]
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au")
            for a, b in itertools.pairwise(role_initials)
        )
        cost, audit, repaired_turns = brute_force_repair(turns, costs)
        results[conv_id] = (
            conv_id,
            gaps,
            *error_counts,
            invalid_transitions,
            cost,
            audit,
        ), list(repaired_turns)
    return results


def hash_turns(turns: list[tuple]) -> str:
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()


def generate_conversation(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    return [
        (
            conv_id,
            rng.choice([n, n, n, n, 2 * n, 0, None]),
            rng.choice([ROLES[n % 2], rng.choice(ROLES)]),
            rng.choice([f"Line {n}.", f"Line {n}!", f"Line {n}", rng.choice(TEXTS)]),
        )
        for n in range(num_turns)
    ]


def assert_repairs_match_reference(
    spark, rows: list[tuple], costs: EditCosts = EditCosts(), **options
) -> None:
    turns_df = create_local_table(spark, rows, SCHEMAS["conversations"]).repartition(3)
    result = repair_conversations(turns_df, costs, **options)
    expected = compute_expected_repairs(rows, costs)
    assert collect_by_id(result.report, "conv_id") == {
        conv_id: report for conv_id, (report, _) in expected.items()
    }
    conversations = defaultdict(list)
    for row in result.turns.orderBy("position").collect():
        conversations[row.conv_id].append((row.role, row.text))
    assert conversations == {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }
    digests = dict(transcript_digests(result.turns).collect())
    assert digests == {
        conv_id: hash_turns(turns) for conv_id, turns in conversations.items()
    }


moves = st.builds(
    Move, st.integers(0, 2), st.integers(0, 2), st.integers(0, 3), st.just("")
)
labelled_moves = st.lists(moves, max_size=6).map(
    lambda step: [move._replace(label=label) for move, label in zip(step, "dbfcea")]
)


@given(st.lists(labelled_moves, max_size=5))
@settings(max_examples=400, deadline=None, database=None)
def test_cheapest_route_matches_brute_force(steps):
    routes = [
        route
        for route in itertools.product(*steps)
        if [move.source for move in route] + [1]
        == [0] + [move.target for move in route]
    ]
    expected = min(
        routes,
        key=lambda r: (sum(m.cost for m in r), [m.label for m in r]),
        default=None,
    )
    assert cheapest_route(steps, 0, 1) == expected


def test_repairs_known_examples(spark):
    conversations = {
        1: [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")],
        2: [("user", "Hi?"), ("user", "Hello.")],
        3: [("assistant", "Hello.")],
        4: [("user", "Hi?"), ("user", "Hi?"), ("assistant", " ")],
        5: [("system", "Be kind.")],
        6: [("assistant", "Hello")],
    }
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    result = repair_conversations(
        create_local_table(spark, rows, SCHEMAS["conversations"])
    )
    assert sorted(result.report.collect()) == [
        (1, 2, 0, 0, 0, 0, 0, "KKK"),
        (2, 1, 0, 0, 0, 1, 2, "KR"),
        (3, 0, 0, 0, 0, 0, 2, "IK"),
        (4, 2, 1, 1, 0, 1, 8, "KDDI"),
        (5, 0, 0, 0, 0, 0, 3, "D"),
        (6, 0, 0, 0, 1, 0, 3, "D"),
    ]
    repaired_df = (
        result.turns.filter("conv_id = 3")
        .orderBy("position")
        .drop("conv_id", "position")
    )
    assert repaired_df.collect() == [
        ("user", "", "I", None),
        ("assistant", "Hello.", "K", 0),
    ]


@pytest.mark.parametrize(
    ("steps_per_block", "costs"),
    [
        (64, EditCosts()),
        (3, EditCosts()),
        (5, EditCosts(rerole=4, delete=2, insert=1, truncated=0)),
    ],
)
def test_repairs_random_conversations_with_nulls_ties_and_duplicate_rows(
    spark, steps_per_block, costs
):
    rng = random.Random(steps_per_block)
    rows = [
        row
        for conv_id in [None, *range(400)]
        for row in generate_conversation(rng, conv_id, rng.randint(1, 14))
    ]
    rows += [*rng.sample(rows, 100), (400, 0, "user", "long " * 500_000)]
    assert_repairs_match_reference(spark, rows, costs, steps_per_block=steps_per_block)


def test_skewed_conversation_is_numbered_and_searched_in_blocks(
    spark, monkeypatch, without_coalescing
):
    range_partitioned_totals = partial(running_totals, max_window_rows=100)
    monkeypatch.setattr(conversation_repair, "running_totals", range_partitioned_totals)
    rng = random.Random(0)
    assert_repairs_match_reference(
        spark,
        generate_conversation(rng, None, 1_500) + generate_conversation(rng, 1, 9),
        steps_per_block=32,
    )


def test_handles_column_collisions_empty_input_and_invalid_costs(spark):
    schema = f"{SCHEMAS['conversations']}, chat int, place string, cost int"
    turns_df = create_local_table(spark, [(1, 0, "user", "Hi.", 5, "x", 9)], schema)
    assert repair_conversations(turns_df).report.collect() == [
        (1, 0, 0, 0, 0, 0, 2, "KI")
    ]
    empty_result = repair_conversations(turns_df.limit(0))
    assert (
        empty_result.report.collect()
        == transcript_digests(empty_result.turns).collect()
        == []
    )
    with pytest.raises(ValueError):
        repair_conversations(turns_df, EditCosts(insert=0))
