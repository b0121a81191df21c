"""Test line deduplication against a sequential reference implementation."""

import random

import pytest

from evenkeel.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, uses_python_udf


def deduplicate_sequentially(
    texts: list[str | None], window_size: int
) -> list[tuple[str | None, set[int]]]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\r\v\f")
        ]
        for window_indices in zip(
            *(non_blank_indices[offset:] for offset in range(window_size))
        ):
            key = tuple(lines[i].strip(" \t\r\v\f") for i in window_indices)
            if key in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(key)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((text and deduplicated_text, removed_indices))
    return results


@pytest.mark.parametrize("window", [1, 3])
def test_removes_duplicates_after_first_occurrence(spark, window):
    rng = random.Random(window)
    lines = ["a", "b ", " b", "c\r", "", "d", "é", "f", "g"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(str(n % 9_000) for n in range(20_000))]
    result_df = remove_repeated_lines(documents(spark, list(enumerate(texts))), window)
    actual = collect_by_id(result_df)
    for doc_id, (text, removed_indices) in enumerate(
        deduplicate_sequentially(texts, window)
    ):
        row, spans = actual[doc_id], actual[doc_id].removed_spans
        assert (row.text, row.removed_lines) == (text, len(removed_indices))
        assert {i for span in spans for i in range(*span)} == removed_indices
        assert all(left.end < right.start for left, right in zip(spans, spans[1:]))
    assert not uses_python_udf(result_df)


def test_shared_footer_is_kept_only_in_first_document(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat(id, '\nx\ny\nz') AS text"
    )
    rows_with_footer = (
        remove_repeated_lines(docs).filter("text != string(doc_id)").collect()
    )
    assert [(row.doc_id, row.text) for row in rows_with_footer] == [(0, "0\nx\ny\nz")]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [(None, "a\nb\nc", 1, 1), (5, "a\nb\nc\nd", 2, 2), (5, "a\nb\nc\nd", 3, 3)]
    result_df = remove_repeated_lines(
        documents(spark, rows, "lines int, removed_lines int")
    )
    actual = result_df.orderBy("lines").select("text", "removed_lines").collect()
    assert list(map(tuple, actual)) == [("", 3), ("a\nb\nc\nd", 0), ("a\nb\nc\nd", 0)]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
