"""Detect and collapse periodic word repetitions, as seen in spam and degenerate model output."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from evenkeel.llm.batches import add_struct_fields, make_text_udf
from evenkeel.llm.grammar import PeriodicSpans, periodic_runs
from evenkeel.llm.words import Words

MIN_RUN_WORDS = 12

_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Add each text's word count ``n_words``, its periodic ``runs``, and the ``collapsed`` text.

    Words are split on ASCII whitespace, indexed from 0 and compared verbatim. A run is a maximal
    span of at least ``min_words`` words that contains its smallest ``period`` at least twice. Runs
    may overlap and are sorted by ``start``, then by period. Collapsing removes every word after a
    run's first period, along with its preceding whitespace, and leaves the rest unchanged.

    Null text has no words and stays null. Texts are searched in full, using memory proportional to
    their length. Duplicate rows are preserved, empty input gives empty output, and existing columns
    named like the output columns are overwritten. No shuffle is required.
    """

    def detect_runs(texts: pa.Array) -> dict:
        words = Words.split(texts, lower=False)
        runs = periodic_runs(words.encode()[0], words.offsets, min_words)
        bounds = np.searchsorted(runs.starts, words.offsets)
        doc_offsets = np.repeat(words.offsets[:-1], np.diff(bounds))
        columns = runs.starts - doc_offsets, runs.stops - runs.starts, runs.periods
        run_structs = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
        return {
            "n_words": words.counts,
            "runs": pa.ListArray.from_arrays(bounds, run_structs),
            "collapsed": _collapse_runs(texts, words, runs),
        }

    return add_struct_fields(docs, make_text_udf(detect_runs, _RESULT_SCHEMA)("text"))


def _collapse_runs(texts: pa.Array, words: Words, runs: PeriodicSpans) -> pa.Array:
    size = len(words.starts) + 1
    drop_starts = runs.starts + runs.periods
    drop_stops = runs.stops
    coverage = np.cumsum(
        np.bincount(drop_starts, minlength=size)
        - np.bincount(drop_stops, minlength=size)
    )
    # Transitions alternately start and end a dropped span, each at the end of the preceding word.
    transitions = np.flatnonzero(np.diff(coverage > 0))
    bounds = np.searchsorted(transitions, words.offsets)
    results = texts.cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(np.diff(bounds)):
        split_points = (
            words.ends[transitions[bounds[row] : bounds[row + 1]]] - words.origins[row]
        )
        edges = [0, *split_points.tolist(), None]
        results[row] = b"".join(
            results[row][start:stop] for start, stop in zip(edges[::2], edges[1::2])
        )
    return pa.array(results, pa.binary()).view(pa.string())
