"""Precompute triple scores and serve threshold queries from the stored results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from evenkeel.operators import reports
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup
from evenkeel.operators.search import extreme_triples
from evenkeel.sources.folders import Folder
from evenkeel.sources.tables import create_local_table
from evenkeel.thresholds import Threshold

_FILTERS = {
    "at_most": reports.filter_at_most,
    "below": reports.filter_below,
    "above": reports.filter_above,
}


class ThresholdNotCoveredError(ValueError):
    """Raised when a threshold requires scores outside the stored ranges."""


@dataclass(frozen=True)
class ScoreStore:
    """A folder with the ``scores`` of all triples outside an excluded variance range (``gap``)."""

    folder: Folder

    @classmethod
    def build(
        cls, cohorts: Cohorts, parent: Folder, name: str, up_to: float, over: float
    ) -> ScoreStore:
        """Run one search and publish the triples with ``var <= up_to`` or ``var > over``."""
        gap = create_local_table(
            cohorts.spark, [(up_to, over)], "up_to double, over double"
        )
        with parent.publish(name) as staging:
            (staging / "scores").write(extreme_triples(cohorts, up_to, over))
            (staging / "gap").write(gap)
        return cls(parent / name)

    @cached_property
    def scores(self) -> DataFrame:
        """The stored triples."""
        return (self.folder / "scores").read()

    @cached_property
    def _gap(self) -> Row:
        return (self.folder / "gap").read().first()

    def matches(self, threshold: Threshold) -> DataFrame:
        """Return the stored triples that satisfy ``threshold``, as a new search would.

        Raises `ThresholdNotCoveredError` if the threshold overlaps the excluded range.
        """
        up_to, over = self._gap
        overlaps_gap = (
            threshold.tau < over if threshold.mode == "above" else threshold.tau > up_to
        )
        if up_to < over and overlaps_gap:
            raise ThresholdNotCoveredError(
                f"{threshold} needs scores between {up_to} and {over}"
            )
        return _FILTERS[threshold.mode](self.scores, threshold.tau)

    def answer(
        self, thresholds: Sequence[Threshold], counts_folder: Folder
    ) -> DataFrame:
        """Return the matches for each ``mode`` and ``tau``, with the match count in ``n``.

        The counts, including zeros, are also written to a new table at ``counts_folder``.
        """
        labels = {t: {"mode": t.mode, "tau": float(t.tau)} for t in thresholds}
        match_dfs = (
            self.matches(threshold).withColumns(
                {name: lit(v) for name, v in label.items()}
            )
            for threshold, label in labels.items()
        )
        matches = reduce(DataFrame.unionByName, match_dfs)
        partial_counts = matches.withColumn("n", lit(1))
        totals = counts_folder.write(
            reports.sum_partial_counts(
                partial_counts, matches.select(), list(labels.values()), ["n"]
            )
        )
        matches_with_counts = Lookup(totals, ["mode", "tau"], stored=True).join(matches)
        return matches_with_counts.select("mode", "tau", "n", *self.scores.columns)
