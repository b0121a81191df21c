"""Tests for grammar-based periodic run detection against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm import grammar
from evenkeel.llm.periodic_runs import find_periodic_runs
from evenkeel.llm.words import sizes_to_offsets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run by checking every period at every position."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(ids) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_run = lengths >= max(min_length, 2 * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            min_periods.setdefault(span, period)
    runs = [(*span, period) for span, period in min_periods.items()]
    return sorted(runs, key=lambda run: run[::2])


def drop_repeated_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped]


def find_runs_per_sequence(
    sequences: list[list[int]], min_length: int
) -> list[list[tuple]]:
    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    ids = np.array([word for sequence in sequences for word in sequence], np.int32)
    runs = list(zip(*grammar.periodic_runs(ids, offsets, min_length)))
    return [
        [
            (start - seq_start, end - start, period)
            for start, end, period in runs
            if seq_start <= start < seq_end
        ]
        for seq_start, seq_end in zip(offsets, offsets[1:])
    ]


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


repeated_patterns = st.tuples(
    st.lists(st.integers(0, 3), max_size=7), st.integers(1, 6)
)
sequences = st.lists(repeated_patterns, max_size=8).map(
    lambda parts: sum((p * n for p, n in parts), [])
)


@given(st.lists(sequences, min_size=1, max_size=4), st.sampled_from([1, 5, 12]))
@settings(max_examples=300, deadline=None, database=None)
def test_runs_match_brute_force_on_random_sequences(batch, min_length):
    assert find_runs_per_sequence(batch, min_length) == [
        brute_force_runs(words, min_length) for words in batch
    ]


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_word(3_000),
        [n.bit_count() % 2 for n in range(4_096)],
        [word for length in range(70) for word in range(length)],
        random.Random(0).choices(range(2), k=3_000),
        [0] * 1_001,
    ],
    ids=["fibonacci", "thue-morse", "staircase", "coin", "constant"],
)
def test_runs_match_brute_force_on_highly_repetitive_sequences(words):
    assert find_runs_per_sequence([words, words], 2) == [brute_force_runs(words, 2)] * 2


@given(sequences)
@settings(max_examples=200, deadline=None, database=None)
def test_re_pair_expands_nonterminals_consistently_and_leaves_no_repeated_pairs(words):
    tree = grammar.re_pair(
        np.unique(words, return_inverse=True)[1], sizes_to_offsets([len(words)])
    )
    nodes = [node for node in zip(*tree) if node[0] >= 0]
    assert len(nodes) == max(len(words) - 1, 0)
    assert len({(rule, tuple(words[start:end])) for rule, start, end in nodes}) == len(
        {n[0] for n in nodes}
    )

    rule_counts, symbols, pos = Counter(node[0] for node in nodes), [], 0
    while pos < len(words):
        reused_rules = [
            (end, ("rule", rule))
            for rule, start, end in nodes
            if start == pos and rule_counts[rule] > 1
        ]
        pos, symbol = max(reused_rules, default=(pos + 1, words[pos]))
        symbols.append(symbol)
    pairs = list(zip(symbols, symbols[1:]))
    assert not any(pair in pairs[n + 2 :] for n, pair in enumerate(pairs))


def test_repeated_pattern_is_searched_once_per_nonterminal(monkeypatch):
    search_counts = []
    crossing_runs = grammar.crossing_runs

    def spy_crossing_runs(ids, derivation, split_points, min_length):
        search_counts.append(len(split_points))
        return crossing_runs(ids, derivation, split_points, min_length)

    monkeypatch.setattr(grammar, "crossing_runs", spy_crossing_runs)
    assert find_runs_per_sequence([list(range(50)) * 2_000], 12) == [[(0, 100_000, 50)]]
    assert search_counts[0] < 100


def test_runs_and_collapsed_text_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            (generate_text(rng, rng.randint(1, 9)) + "\n") * rng.randint(1, 7)
            for _ in range(n % 9)
        )
        for n in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS[:-1], "a A " * 6, "é é " * 12]
    actual = collect_by_id(find_periodic_runs(documents(spark, list(enumerate(texts)))))
    for doc_id, text in enumerate(texts):
        words, row = re.findall(WORD_PATTERN, text or ""), actual[doc_id]
        runs = brute_force_runs(words)
        assert (row.n_words, list(map(tuple, row.runs))) == (len(words), runs)
        assert re.findall(WORD_PATTERN, row.collapsed or "") == drop_repeated_words(
            words, runs
        )
        assert runs or row.collapsed == text
    assert sum(len(row.runs) for row in actual.values()) > 200


def test_collapsing_preserves_surrounding_whitespace(spark):
    docs = documents(spark, [(1, " Title\n\n" + "buy\tnow " * 3 + "buy\n\nThe  end ")])
    row = find_periodic_runs(docs, min_words=6).first()
    assert (row.runs, row.collapsed) == ([(1, 7, 2)], " Title\n\nbuy\tnow\n\nThe  end ")


def test_searches_million_word_text_without_truncation(spark):
    passage = " ".join(map(str, range(300_000)))
    docs = documents(spark, [(1, f"{passage} {passage}" + " x" * 400_000)])
    row = find_periodic_runs(docs).first()
    assert row.runs == [(0, 600_000, 300_000), (600_000, 400_000, 1)]
    assert row.collapsed == f"{passage} x"


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = documents(spark, [(None, "a " * 12, "old", 7)] * 2, "RUNS string, row int")
    result_df = find_periodic_runs(docs)
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "n_words",
        "runs",
        "collapsed",
    ]
    assert result_df.collect() == [(None, "a " * 12, 7, 12, [(0, 12, 1)], "a ")] * 2
    assert find_periodic_runs(docs.limit(0)).collect() == []
