"""Run all approximate searches and sketch reports using only a table of sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenkeel.operators.cohorts import SketchCohorts
from evenkeel.operators.sketch_search import SketchSearch, count_graded, graded_matches
from evenkeel.operators.sketches import sketch_estimates, sketch_sparsity
from evenkeel.session import WIDE_ROW_SETTINGS, use_default_settings, run_concurrently
from evenkeel.sources.folders import Folder


def search_sketches(
    sketches: DataFrame,
    keys: Sequence[str],
    grid: Sequence[SketchSearch],
    output: Folder,
) -> DataFrame:
    """Search the `sketch_build` output for vectors with an ``id`` and return the matches.

    Writes ``matches``, their ``counts`` per group and parameter combination, per-vector
    ``estimates`` and per-group ``sparsity``.
    """
    cohorts = SketchCohorts(sketches, keys)
    shapes = list(dict.fromkeys(shape for search in grid for shape in search.shapes))

    def search_and_count() -> DataFrame:
        matches = (output / "matches").write(graded_matches(cohorts, grid))
        (output / "counts").write(count_graded(matches, sketches.select(*keys), grid))
        return matches

    with use_default_settings(output.spark, WIDE_ROW_SETTINGS):
        matches, *_ = run_concurrently(
            output.spark,
            search_and_count,
            lambda: (output / "estimates").write(sketch_estimates(sketches, shapes)),
            lambda: (output / "sparsity").write(sketch_sparsity(cohorts, shapes)),
        )
    return matches
