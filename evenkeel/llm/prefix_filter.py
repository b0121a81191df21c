"""Prefix filtering to split overlapping sets into candidate groups for a similarity join.

Pages built from one template share most of their shingles, so every pair is a candidate even if
none is a duplicate. With each set sorted rarest element first, the overlap of two sets is bounded
by the suffix starting at their first common element. Similar sets must therefore share an element
in a short prefix, which excludes the template's shingles (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). No pairs are enumerated, and no similar pair is separated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from evenkeel.llm.linking import find_link_components
from evenkeel.operators.joins import salted_join
from evenkeel.sources.folders import materialize

# Relative slack on the threshold, so that rounding cannot reject a pair that just meets it.
_ROUNDING_TOLERANCE = 1e-9


def find_prefix_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign a ``group`` to each ``id`` whose set may reach a Jaccard similarity of ``threshold``.

    ``sets`` has one row per ``id`` (a long) with a non-empty array of distinct ``elements``. Any
    two sets that meet the threshold share a group. Sets missing from the result match no other set.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold lies above 0 and up to 1, not at {threshold}")
    prefixes = materialize(
        _prefixes(materialize(sets), threshold * (1 - _ROUNDING_TOLERANCE))
    )
    # In a similar pair, the smaller set's size bound (``room``) is at least the size of the larger
    # set, and therefore at least its own size.
    representatives = (
        prefixes.filter("room >= size")
        .groupBy("element")
        .agg(
            F.min("id").alias("host"),
            F.min("size").alias("least"),
            F.max("room").alias("most"),
        )
    )
    candidates = salted_join(prefixes, representatives, ["element"]).filter(
        "room >= least AND size <= most"
    )
    return find_link_components(candidates.selectExpr("id AS a", "host AS b"))


def _prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each ``element`` that could be the rarest one a set shares with a similar set.

    ``room`` is the upper bound on the other set's size in that case.
    """
    postings = sets.selectExpr("id", "explode(elements) AS element")
    shared_elements = materialize(
        postings.groupBy("element").count().filter("count > 1")
    )
    sorted_sets = (
        salted_join(postings, shared_elements, ["element"])
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("count", "element")))["element"].alias(
                "shared"
            )
        )
        .join(sets.select("id", size("elements").alias("size")).hint("merge"), "id")
    )
    prefix_length = size("shared") - ceil(col("size") * threshold) + 1
    prefix = posexplode(
        F.slice("shared", 1, greatest(prefix_length, lit(0)).cast("int"))
    )
    exploded = sorted_sets.select("id", "size", size("shared").alias("shares"), prefix)
    max_match_size = (col("shares") - col("pos")) * (1 + 1 / threshold) - col("size")
    return exploded.select(
        "id", "size", col("col").alias("element"), max_match_size.alias("room")
    )
