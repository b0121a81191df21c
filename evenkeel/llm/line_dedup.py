"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from evenkeel.functions.columns import evaluate_once
from evenkeel.llm.batches import doc_key, unpack_row, pack_row
from evenkeel.llm.spans import gaps, merge_sorted_spans, span
from evenkeel.operators.joins import salted_join
from evenkeel.sources.folders import materialize

_BLANKS = " \t\r\v\f"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Cut from ``text`` every run of ``window`` consecutive lines but its first occurrence.

    First means smallest ``doc_id`` (nulls last), then earliest line, so a document's own repeats
    go too. Lines are compared without the blanks around them. Blank lines are passed over, and go
    only from inside a removed run. ``removed_spans`` has the merged ranges of removed lines,
    counted from 0 with the end excluded, and ``removed_lines`` their total.

    A null text stays null, and a text of fewer lines than a window stays whole. Rows with the same
    id and text count as one document and get the same result. Texts of any length are read whole,
    an empty table stays empty, and columns of the results' names are replaced.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one line, not {window}")
    windows = materialize(_windows(docs, window))
    firsts = (
        windows.groupBy("key")
        .agg(
            F.min(struct("doc", "lines")).alias("first"),
            F.count("*").alias("occurrences"),
        )
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    removals = (
        salted_join(windows, firsts, ["key"])
        .filter(struct("doc", "lines") != col("first"))
        .groupBy("doc")
        .agg(sort_array(collect_set("lines")).alias("covered"))
        .select("doc", evaluate_once(col("covered")).alias("covered"))
        .select("doc", merge_sorted_spans(col("covered")).alias("spans"))
    )
    marked = (
        docs.select(doc_key(), pack_row())
        .join(removals, "doc", "left")
        .select(
            "row",
            coalesce("spans", array()).alias("removed_spans"),
            evaluate_once(split("row.text", "\n")).alias("lines"),
        )
    )
    kept = transform(
        gaps(col("removed_spans"), array_size("lines")),
        lambda gap: F.slice("lines", gap["start"] + 1, gap["end"] - gap["start"]),
    )
    removed = aggregate(
        "removed_spans", lit(0), lambda n, run: n + run["end"] - run["start"]
    )
    results = {"text": array_join(flatten(kept), "\n"), "removed_lines": removed}
    return unpack_row(marked.withColumns(results), [*results, "removed_spans"])


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """One row per window, with its ``doc``, its range of ``lines`` and a 128-bit ``key``."""

    def describe(line: Column, place: Column) -> Column:
        trimmed = btrim(line, lit(_BLANKS))
        return when(
            trimmed != "", struct(place.alias("at"), xxhash64(trimmed).alias("hash"))
        )

    filled = array_compact(transform(split("text", "\n"), describe))
    lines = docs.select(doc_key(), evaluate_once(filled).alias("filled"))

    def window_at(first: Column) -> Column:
        run = F.slice("filled", first, window)
        halves = xxhash64(run["hash"]), xxhash64(lit(window), reverse(run["hash"]))
        return struct(
            struct(*halves).alias("key"),
            span(run[0]["at"], run[window - 1]["at"] + 1).alias("lines"),
        )

    count = size("filled") - window + 1
    firsts = when(count > 0, sequence(lit(1), count))
    return lines.select("doc", inline(transform(firsts, window_at)))
