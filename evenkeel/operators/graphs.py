"""Graph operations on matched ids: greedy disjoint selection and connected components."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, struct

from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import Lookup
from evenkeel.operators.search import TRIPLE_IDS
from evenkeel.sources.folders import materialize


def disjoint_triples(matches: DataFrame) -> DataFrame:
    """Greedily select triples that share no ids, in order of variance and then id.

    A triple that ranks first for all three of its ids is always selected, regardless of other
    choices. Each iteration selects all such triples at once and drops those that overlap them.
    """
    candidates = materialize(matches.groupBy(TRIPLE_IDS).agg(F.min("var").alias("var")))
    member_id = explode(array(*TRIPLE_IDS)).alias("id")
    selected = [candidates.limit(0)]
    while not candidates.isEmpty():
        by_member = candidates.select(
            member_id, struct("var", *TRIPLE_IDS).alias("triple")
        )
        best_per_id = by_member.groupBy("id").agg(F.min("triple").alias("triple"))
        selected.append(materialize(_triples_with_all_members(best_per_id)))
        used_ids = Lookup(selected[-1].select(member_id), ["id"], stored=True)
        candidates = materialize(
            _triples_with_all_members(used_ids.join(by_member, "anti"))
        )
    return reduce(DataFrame.unionByName, selected)


def _triples_with_all_members(by_member: DataFrame) -> DataFrame:
    """Return the triples that have a row for each of their three members."""
    return by_member.groupBy("triple").count().filter("count = 3").select("triple.*")


def match_components(matches: DataFrame) -> DataFrame:
    """Label each matched ``id`` with its ``component``, identified by the smallest id in it.

    ``members`` and ``matches`` count the component's ids and triples.
    """
    pairs = matches.select(
        col("x_id").alias("a"), explode(array("y_id", "z_id")).alias("b")
    )
    edges = materialize(pairs.groupBy("a", "b").count())
    by_id = edges.select(explode(array("a", "b")).alias("id"), "count").groupBy("id")
    roots = connected_components(edges).withColumnRenamed("node", "id")
    nodes = by_id.agg(F.sum("count").alias("ends")).join(roots, "id", "left")
    nodes = materialize(
        nodes.select("id", "ends", coalesce("root", "id").alias("component"))
    )
    # Each triple contributes two edges, and therefore four endpoints.
    components = nodes.groupBy("component").agg(
        count("*").alias("members"), expr("sum(ends) div 4").alias("matches")
    )
    with_counts = Lookup(components, ["component"]).join(nodes)
    return with_counts.select("id", "component", "members", "matches")
