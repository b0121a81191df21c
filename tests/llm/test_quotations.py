"""Tests for quotation linking on hand-written and random threads. All messages are synthetic."""

import random
import re
import textwrap
from collections import Counter, defaultdict
from itertools import groupby

from evenkeel.llm.quotations import build_conversations, link_replies
from evenkeel.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    uses_python_udf,
)

SCHEMA = "conv_id long, turn long, role string, text string"
THREAD = [
    "How do I bleed\na radiator?\n\nAnd which key fits?",
    "Ann wrote:\n> how do I  BLEED a\n> radiator?\n\nOpen the valve.",
    "> And which key fits?\nA square one.",
    "Thanks!\n\nOn Monday, Bo wrote:\n\n> Open the valve.\n> > How do I bleed\n>> a radiator?",
    "> something nobody said\n> > A square one.\nWhere from?",
    "Any hardware shop.",
]


def thread(spark):
    rows = [
        (1, turn, ("user", "helper")[turn % 2], text)
        for turn, text in enumerate(THREAD)
    ]
    return create_local_table(
        spark, [*rows, (2, 0, "user", "> Open the valve.\nWhy?")], SCHEMA
    )


def test_quotes_are_linked_to_source_messages_and_removed(spark):
    replies = link_replies(thread(spark).repartition(3)).selectExpr(
        "10 * id.conv_id + id.turn AS key",
        "text",
        "parent.turn",
        "link",
        "quoted.origin.turn",
    )
    assert {
        key: tuple(row)[1:] for key, row in collect_by_id(replies, "key").items()
    } == {
        10: (THREAD[0], None, None, []),
        11: ("Open the valve.", 0, "quote", [0]),
        12: ("A square one.", 0, "quote", [0]),
        13: ("Thanks!", 1, "quote", [1, 0]),
        14: ("> something nobody said\nWhere from?", 2, "quote", [2]),
        15: ("Any hardware shop.", 4, "order", []),
        20: ("> Open the valve.\nWhy?", None, None, []),
    }


def test_conversations_follow_reply_chains(spark):
    chats = build_conversations(thread(spark))
    rows = chats.orderBy("conv_id", "first_turn").collect()
    turns = [[message.turn for message in row.messages] for row in rows]
    assert turns == [[0, 1, 3], [0, 2, 4, 5], [0]]
    assert [message.context for message in rows[1].messages] == [
        True,
        False,
        False,
        False,
    ]
    assert rows[1].chat.startswith(f"<|user|>\n{THREAD[0]}\n<|end|>\n")
    assert rows[2].chat == "<|user|>\n> Open the valve.\nWhy?\n<|end|>\n"
    assert not uses_python_udf(chats)


def test_preserves_unmatched_quotes(spark):
    texts = [
        "Like this:\n>>> 1 + 1\n2",
        "Translate what Kant wrote:\n> Sapere aude",
        "a\n\n\nb\n",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    chat = build_conversations(create_local_table(spark, rows, SCHEMA)).first()
    assert [message.text for message in chat.messages] == texts


def generate_thread(rng: random.Random) -> list[str]:
    """Generate messages with full, partial or rewrapped quotes of earlier messages or external text."""
    texts = []
    for _ in range(rng.randint(1, 12)):
        blocks = [textwrap.fill(generate_text(rng, rng.randint(1, 14)), 40), "regards"][
            : rng.randint(1, 2)
        ]
        for source in rng.choices([*texts, generate_text(rng, 6)], k=rng.randint(0, 2)):
            paragraph = rng.choice(source.split("\n\n"))
            passage = rng.choice(
                [source, paragraph.upper(), textwrap.fill(paragraph, 25) + "\n"]
            )
            quote = "> " + passage.replace("\n", "\n> ")
            blocks.append(rng.choice(["", "Kim wrote:\n", "Kim wrote:\n\n"]) + quote)
        texts.append("\n\n".join(rng.sample(blocks, len(blocks))))
    return texts


def brute_force_quote_links(texts: list[str]) -> list[tuple]:
    """Return each message's text without matched quotes, its parent turn and its quoted turns."""
    source_turns, links = {}, []
    for turn, text in enumerate(texts):
        raw_lines = text.split("\n")
        depths = [re.match("[> ]*", line)[0].count(">") for line in raw_lines] + [0, 0]
        normalized = [
            " ".join(line.lstrip("> ").lower().split()) for line in raw_lines
        ] + ["", ""]
        content_indices = [
            n
            for n in range(len(raw_lines))
            if normalized[n]
            and not (
                normalized[n].endswith("wrote:")
                and depths[n + 2 - bool(normalized[n + 1])] > depths[n]
            )
        ]
        runs = groupby(
            enumerate(content_indices),
            lambda pair: (pair[1] - pair[0], depths[pair[1]]),
        )
        passages = {tuple(n for _, n in run) for _, run in runs} | {
            (n,) for n in content_indices
        }
        passages.add(tuple(n for n in content_indices if not depths[n]))
        votes, matched_indices = defaultdict(Counter), set()
        for line_indices in passages:
            passage = " ".join(normalized[n] for n in line_indices)
            depth = depths[line_indices[0]]
            if not depth:
                source_turns.setdefault(passage, turn)
            elif source_turns.get(passage, turn) < turn:
                votes[depth][source_turns[passage]] += len(passage)
                matched_indices.update(line_indices)
        retained_lines = []
        for n, line in enumerate(raw_lines):
            prev_matched = (
                max((m for m in content_indices if m <= n), default=None)
                in matched_indices
            )
            next_matched = (
                min((m for m in content_indices if m >= n), default=None)
                in matched_indices
            )
            if not (
                next_matched
                if normalized[n]
                else depths[n] and (prev_matched or next_matched)
            ):
                retained_lines.append(line)
        quoted_turns = [max(zip(v.values(), v))[1] for _, v in sorted(votes.items())]
        parent = quoted_turns[0] if quoted_turns else turn - 1 if turn else None
        cleaned_text = (
            re.sub("\n{3,}", "\n\n", "\n".join(retained_lines)).strip("\n")
            if matched_indices
            else text
        )
        links.append((cleaned_text, parent, quoted_turns))
    return links


def test_links_match_brute_force_on_random_threads(spark):
    threads = [generate_thread(random.Random(seed)) for seed in range(40)]
    rows = [
        (n, *turn, "user")
        for n, texts in enumerate(threads)
        for turn in enumerate(texts)
    ]
    messages = create_local_table(
        spark, rows, "conv_id long, turn long, text string, role string"
    )
    expected = list(map(brute_force_quote_links, threads))
    seen = []
    for chat in build_conversations(messages.repartition(3)).collect():
        for message in chat.messages:
            actual = message.text, message.reply_to, message.quoted_turns
            assert actual == expected[chat.conv_id][message.turn]
        first, *replies = chat.messages
        assert first.context or first.reply_to is None
        assert [m.reply_to for m in replies] == [m.turn for m in chat.messages[:-1]]
        seen += [(chat.conv_id, m.turn) for m in chat.messages if not m.context]
    assert sorted(seen) == [row[:2] for row in rows]


def test_removes_very_large_quote_completely(spark):
    text = "\n\n".join(
        f"point {n} of the list\nand the reason for {n}" for n in range(30_000)
    )
    quote = "> " + text.replace("\n", "\n> ")
    rows = [(1, 0, "user", text), (1, 1, "helper", f"{quote}\nAgreed.")]
    replies = (
        link_replies(create_local_table(spark, rows, SCHEMA)).orderBy("id").collect()
    )
    assert [reply.text for reply in replies] == [text, "Agreed."]


def test_splits_long_thread_into_ordered_parts(spark):
    text_expr = (
        "concat('> point ', id - 2, '\n> regards\n\npoint ', id, '\n\nregards') AS text"
    )
    messages = spark.range(600).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", text_expr
    )
    rows = (
        build_conversations(messages, max_turns=50)
        .orderBy("first_turn", "part")
        .collect()
    )
    turns = [message.turn for row in rows for message in row.messages]
    assert turns == [0, *range(1, 600, 2), *range(0, 600, 2)]
    assert max(row.n_turns for row in rows) == 50


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [(None, turn, None, text, 0) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(7, None, "a", "last", 0), (7, 1, "a", "x", 0), (7, 1, "a", "x", 1)]
    rows.append((7, 1, "b", ">" * 9_000, 0))
    chats = collect_by_id(
        build_conversations(create_local_table(spark, rows, f"{SCHEMA}, id int")),
        "conv_id",
    )
    assert [message.text for message in chats[None].messages] == [
        t or "" for t in EDGE_CASE_TEXTS
    ]
    assert chats[None].chat.startswith("<|unknown|>\n\n<|end|>\n")
    assert [message.turn for message in chats[7].messages] == [1, 1, None]


def test_empty_input_produces_no_conversations(spark):
    assert build_conversations(create_local_table(spark, [], SCHEMA)).count() == 0
