"""Connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from evenkeel.kernels.forests import union_sets
from evenkeel.operators.joins import salted_join
from evenkeel.sources.folders import materialize

LINK_BATCH_SIZE = 1 << 20


def connected_components(
    links: DataFrame, batch_size: int = LINK_BATCH_SIZE
) -> DataFrame:
    """Map each non-root ``node`` of the edge list (``a``, ``b``) to its component's ``root``.

    The root is the smallest node in the component and has no output row. Edges point from the
    larger node to the smaller (its parent) and are rewired iteratively into a star forest
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The
    edge count never grows, and a path converges in O(log n) iterations. In every iteration, each
    task also applies path compression to its own edges, about ``batch_size`` at a time.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    while True:
        edges = materialize(
            edges.distinct().mapInArrow(compress_paths, edges.schema.toNullable())
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _rewire(edges)


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Point each node at the smallest node reachable within this batch of edges."""
    endpoints = pa.concat_arrays(edges.columns)
    nodes = endpoints.unique().sort()
    indices = np.arange(len(nodes))
    roots = union_sets(
        indices.copy(), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    )
    return pa.record_batch({"node": nodes, "parent": nodes.take(roots)}).filter(
        roots != indices
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    nodes = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    degrees = nodes.groupBy("node").agg(
        F.sum("parents").alias("parents"), count("*").alias("n")
    )
    return degrees.filter("parents > 0 AND n > 1").count() == 0


def _rewire(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent and move its other edges to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    grandparents = min_parents.selectExpr("node AS parent", "least AS grandparent")
    joined = materialize(salted_join(edges, min_parents, ["node"]))
    rewired = salted_join(joined, grandparents, ["parent"], "left").selectExpr(
        "if(parent = least, node, least) AS a", "coalesce(grandparent, parent) AS b"
    )
    return rewired.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
