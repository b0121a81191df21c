"""Find integer vectors that offset each other on Spark, using exact or sketch-based search."""

import sys

from pyspark import cloudpickle

from evenkeel.kernels.count_min import CountMin, independent_hashes
from evenkeel.operators.cohorts import Cohorts, SketchCohorts
from evenkeel.operators.delays import plan_delays
from evenkeel.operators.history import match_periods, matches_at
from evenkeel.operators.parsing import parse_lines, parse_vectors, split_vectors
from evenkeel.operators.reports import (
    filter_above,
    filter_at_most,
    filter_below,
    preview_matches,
    sorted_matches,
    threshold_sweep,
    triple_count,
)
from evenkeel.operators.requests import triple_vector_sum
from evenkeel.operators.search import (
    added_triples,
    ordered_pairs,
    ordered_triples,
    triple_search,
)
from evenkeel.operators.sketch_search import (
    SketchSearch,
    approx_search_above,
    approx_search_below,
    approx_search_grid,
)
from evenkeel.operators.sketches import (
    sketch_build,
    sketch_merge,
    sketch_second_moment,
    sketch_sparsity,
    sketch_variance,
)
from evenkeel.operators.sql_search import (
    register_sum_var,
    sql_sum_var,
    triple_search_sql,
)
from evenkeel.operators.validation import strict_load, vector_dimension, vector_variance
from evenkeel.sources.vector_files import (
    scan_vector_folder,
    scan_vectors_csv,
    scan_vectors_text,
)
from evenkeel.thresholds import above, at_most, below

__all__ = [
    "Cohorts",
    "CountMin",
    "SketchCohorts",
    "SketchSearch",
    "above",
    "added_triples",
    "approx_search_above",
    "approx_search_below",
    "approx_search_grid",
    "at_most",
    "below",
    "filter_above",
    "filter_at_most",
    "filter_below",
    "independent_hashes",
    "match_periods",
    "matches_at",
    "ordered_pairs",
    "ordered_triples",
    "parse_lines",
    "parse_vectors",
    "plan_delays",
    "preview_matches",
    "register_sum_var",
    "scan_vector_folder",
    "scan_vectors_csv",
    "scan_vectors_text",
    "sketch_build",
    "sketch_merge",
    "sketch_second_moment",
    "sketch_sparsity",
    "sketch_variance",
    "sorted_matches",
    "split_vectors",
    "strict_load",
    "threshold_sweep",
    "triple_count",
    "triple_search",
    "triple_search_sql",
    "vector_dimension",
    "vector_variance",
]

# Pickle task code by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
