"""Test benchmark decontamination against brute-force n-gram matching."""

import random
import re

import pytest

from evenkeel.llm.decontamination import find_contamination
from evenkeel.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list]:
    """Return the word count, matched word positions and IDs of the matching benchmark items."""
    words = split_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item, WORD_PATTERN)
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        }
        for i in range(len(words) if item else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_ids - {None})


def benchmark(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


SMALL_SHARD_OPTIONS = {"shard_bytes": 900, "block_bytes": 400}


@pytest.mark.parametrize(
    "sizes", [{}, SMALL_SHARD_OPTIONS, SMALL_SHARD_OPTIONS | {"blocks_per_pass": 2}]
)
def test_finds_all_contaminated_spans(spark, sizes):
    rng = random.Random(0)
    items = [(n, generate_text(rng, 25, "cc")) for n in range(5)]
    items += [
        (5, "One, two"),
        (6, "?!"),
        (7, None),
        (8, items[0][1]),
        (None, "x"),
        items[1],
    ]

    def sample_excerpt() -> str:
        words = rng.choice(items[:5])[1].split()
        start = rng.randrange(15)
        return rng.choice([" ", ", ", "\n"]).join(
            words[start : start + rng.randint(8, 14)]
        )

    separators = [" 😀", " 😀 "] * 30
    texts = [
        f"{generate_text(rng, n % 4, 'bb')} {sample_excerpt()}{sep}{sample_excerpt()}"
        for n, sep in enumerate(separators)
    ]
    item_words = items[2][1].split()
    texts += [
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        "one two",
        "ONE TWO",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, list(enumerate(texts)), parts=1)
    actual = collect_by_id(find_contamination(docs, benchmark(spark, items), **sizes))
    for doc_id, text in enumerate(texts):
        row, (n_words, matched_positions, item_ids) = actual[
            doc_id
        ], brute_force_contamination(text, items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert row.contaminated == bool(matched_positions)
        lowercase_text = (text or "").encode().lower().decode()
        word_spans = [
            match.span() for match in re.finditer(WORD_PATTERN, lowercase_text)
        ]
        starts = [
            word_spans[i][0]
            for i in sorted(matched_positions)
            if i - 1 not in matched_positions
        ]
        ends = [
            word_spans[i][1]
            for i in sorted(matched_positions)
            if i + 1 not in matched_positions
        ]
        assert list(map(tuple, row.spans)) == list(zip(starts, ends))
        clean_words = [
            word
            for i, word in enumerate(split_words(text, WORD_PATTERN))
            if i not in matched_positions
        ]
        assert split_words(row.clean_text, WORD_PATTERN) == clean_words
        assert matched_positions or row.clean_text == text
    assert 20 < sum(row.contaminated for row in actual.values()) < len(texts) - 5


def test_multi_block_benchmark_does_not_materialize_documents(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "concat('word', id) AS text")
    benchmark_df = benchmark(spark, [(n, f"word{n}") for n in range(3)])
    result_df = find_contamination(docs, benchmark_df, block_bytes=1)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Range" in plan and plan.count("ArrowEvalPython") == 1
    assert {
        doc_id: row.item_ids for doc_id, row in collect_by_id(result_df).items()
    } == {0: [0], 1: [1], 2: [2]}


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    docs = documents(spark, [(None, "a b c", 1, "old")] * 2, "hits int, spans string")
    benchmark_df = create_local_table(
        spark, [("q", "b")], "item_id string, text string"
    )
    actual = (
        find_contamination(docs, benchmark_df)
        .select("hits", "item_ids", "clean_text")
        .collect()
    )
    assert list(map(tuple, actual)) == [(1, ["q"], "a \n c")] * 2


def test_handles_empty_input(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "a"), (2, None)]), benchmark(spark, [])
    )
    assert not any(row.contaminated for row in result_df.collect())
