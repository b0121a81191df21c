"""Column expressions over arrays of zero-based, half-open spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    get,
    ifnull,
    lit,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def span(start: Column, end: Column) -> Column:
    """Build a span struct with ``start`` and ``end`` fields."""
    return struct(start.alias("start"), end.alias("end"))


def merge_sorted_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    opening_spans = F.filter(
        spans, lambda s, i: ifnull(get(spans, i - 1)["end"] < s["start"], lit(True))
    )
    closing_spans = F.filter(
        spans, lambda s, i: ifnull(s["end"] < get(spans, i + 1)["start"], lit(True))
    )
    return zip_with(opening_spans["start"], closing_spans["end"], span)


def gaps(spans: Column, length: Column) -> Column:
    """Return the complement of sorted, disjoint spans in ``[0, length)``. Gaps may be empty."""
    return zip_with(
        array_prepend(spans["end"], lit(0)), array_append(spans["start"], length), span
    )


def replace_spans(text: Column, spans: Column, replacement: str = "\n") -> Column:
    """Replace each span of code points with ``replacement``. Spans must be sorted and disjoint."""
    retained_segments = transform(
        gaps(spans, F.length(text)),
        lambda gap: substring(text, gap["start"] + 1, gap["end"] - gap["start"]),
    )
    return when(text.isNotNull(), array_join(retained_segments, replacement))
