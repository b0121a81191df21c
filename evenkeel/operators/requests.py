"""Score the triples (``x_id``, ``y_id``, ``z_id``) that planners request."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnull,
    lit,
    size,
    struct,
    to_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.vectors import is_valid_vector, variance, vector_sum
from evenkeel.operators.joins import prefilter, salted_join
from evenkeel.operators.search import TRIPLE_IDS
from evenkeel.operators.tiling import choose_task_count
from evenkeel.sources.folders import materialize
from evenkeel.thresholds import FLAT_TAU

_REQUESTS_PER_BUNDLE = 256


def usable_vectors(store: DataFrame) -> DataFrame:
    """Filter the store to valid vectors and add ``vec_length``."""
    return store.where(is_valid_vector()).withColumn("vec_length", size("vec"))


def prefilter_requested_rows(requests: DataFrame, table: DataFrame) -> DataFrame:
    """`prefilter` a table to the ``vec_id`` values referenced by a small batch of requests."""
    return prefilter(
        table, requests.select(explode(array(*TRIPLE_IDS)).alias("vec_id"))
    )


def gather_members(
    requests: DataFrame, table: DataFrame, id_cols: Sequence[str] = TRIPLE_IDS
) -> DataFrame:
    """Replace the id columns with ``members``, an unordered array of the matching ``table`` rows.

    ``table`` must have one row per ``vec_id``. Unknown ids are skipped. Each member crosses the
    network once, and frequently requested vectors are spread across several tasks.
    """
    other_cols = requests.drop(*id_cols).columns
    requested_ids = requests.select(
        *other_cols, explode(array(*id_cols)).alias("vec_id")
    )
    members = table.select(
        "vec_id", struct(*table.drop("vec_id").columns).alias("member")
    )
    joined = salted_join(requested_ids, members, ["vec_id"], "left")
    return joined.groupBy(other_cols).agg(collect_list("member").alias("members"))


def member_fields(name: str, count: int = 3) -> list[Column]:
    """Extract field ``name`` from each element of ``members``, or null if the member is missing."""
    return [get("members", index)[name] for index in range(count)]


def _has_distinct_ids(id_cols: Sequence[str]) -> Column:
    return size(array_distinct(array(*id_cols))) == len(id_cols)


def _all_found_with_equal_length(count: int) -> Column:
    lengths = col("members.vec_length")
    return (size(lengths) == count) & (array_min(lengths) == array_max(lengths))


def valid_requests(
    requests: DataFrame, table: DataFrame, id_cols: Sequence[str] = TRIPLE_IDS
) -> DataFrame:
    """Return requests for distinct, equal-length vectors in ``table``, with their ``members``."""
    with_members = gather_members(
        requests.where(_has_distinct_ids(id_cols)), table, id_cols
    )
    valid = with_members.where(_all_found_with_equal_length(len(id_cols)))
    return valid.withColumn("vec_length", member_fields("vec_length")[0])


def map_valid_requests(
    requests: DataFrame,
    table: DataFrame,
    column: str,
    batch_fn: Callable[[pa.RecordBatch, list[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to the `valid_requests`, replacing their ids with the ``schema`` columns.

    ``batch_fn`` receives a batch of requests with their ``vec_length``, and one array of ``column``
    values per member. Requests are processed in bundles, and each row of ``table`` is sent to a
    bundle only once, no matter how many of its requests reference that row.
    """
    passthrough_schema = requests.drop(*TRIPLE_IDS).schema
    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(f"vec_length int, {schema}")]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_bundle(bundle: pa.Table, members: pa.Table) -> pa.Table:
        if not members:
            return arrow_schema.empty_table()
        bundle, members = (
            pa.concat_batches(side.to_batches()) for side in (bundle, members)
        )
        ids = members["vec_id"]
        lengths = members["vec_length"].to_numpy()
        is_unique = np.bincount(pc.index_in(ids, ids), minlength=len(ids)) == 1
        indices = np.array(
            [pc.index_in(bundle[name], ids).fill_null(-1) for name in TRIPLE_IDS]
        )
        is_valid_member = (
            (indices >= 0)
            & is_unique[indices]
            & (lengths[indices] == lengths[indices[0]])
        )
        is_valid = is_valid_member.all(axis=0)
        bundle = bundle.append_column(
            "vec_length", members["vec_length"].take(indices[0].clip(0))
        )
        bundle = bundle.select([*passthrough_schema.names, "vec_length"]).filter(
            is_valid
        )
        results = list(
            batch_fn(bundle, [members[column].take(idx[is_valid]) for idx in indices])
        )
        return pa.Table.from_batches(results) if results else arrow_schema.empty_table()

    well_formed = requests.dropna(subset=TRIPLE_IDS).where(
        _has_distinct_ids(TRIPLE_IDS)
    )
    bundled = _bundle_requests(well_formed, table)
    vec_id = explode(array(*TRIPLE_IDS)).alias("vec_id")
    requested_ids = bundled.select(
        col("_bundle").alias("_wanted_by"), vec_id
    ).distinct()
    member_rows = salted_join(
        requested_ids, table.select("vec_id", "vec_length", column), ["vec_id"]
    )
    num_tasks = max(choose_task_count(requests.sparkSession, bundled.count()), 1)
    left = bundled.repartition(num_tasks, "_bundle").groupBy("_bundle")
    right = member_rows.repartition(num_tasks, "_wanted_by").groupBy("_wanted_by")
    return left.cogroup(right).applyInArrow(process_bundle, output_schema)


def _bundle_requests(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Assign each request to a ``_bundle`` of bounded size and materialize the result.

    Requests are sorted by their first member's ``pool_id``, if the table has that column, and then
    by member ids, so that requests in the same bundle tend to share members.
    """
    df, sort_cols = requests, TRIPLE_IDS
    if "pool_id" in table.columns:
        pool_ids = table.groupBy(col("vec_id").alias("x_id")).agg(
            F.min("pool_id").alias("_home")
        )
        df = salted_join(requests, pool_ids, ["x_id"])
        sort_cols = ["_home", *TRIPLE_IDS]
    bundle_id = expr(f"monotonically_increasing_id() div {_REQUESTS_PER_BUNDLE}").alias(
        "_bundle"
    )
    return materialize(df.orderBy(sort_cols).select(*requests.columns, bundle_id))


def triple_vector_sum(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return each valid request's ``request_id`` and the sum of its three vectors as ``vec``."""
    vectors = usable_vectors(store).select("vec_id", "vec_length", "vec")
    valid = valid_requests(requests.select("request_id", *TRIPLE_IDS), vectors)
    return valid.select("request_id", vector_sum(*member_fields("vec")).alias("vec"))


def evaluate_requests(
    requests: DataFrame, store: DataFrame, default_tau: int = FLAT_TAU
) -> DataFrame:
    """Compute each request's ``var`` and ``status`` (accepted, refused or invalid)."""
    normalized = requests.select(
        "request_id",
        to_date("requested_at").alias("request_day"),
        coalesce("tau", lit(default_tau)).alias("tau"),
        _has_distinct_ids(TRIPLE_IDS).alias("different"),
        *TRIPLE_IDS,
    )
    vectors = usable_vectors(store).select("vec_id", "vec_length", "vec")
    is_valid = col("different") & _all_found_with_equal_length(3)
    status = when(isnull("var"), "invalid").when(col("var") <= col("tau"), "accepted")
    return (
        gather_members(normalized, vectors)
        .withColumn("vec", when(is_valid, vector_sum(*member_fields("vec"))))
        .withColumn("var", variance())
        .select(
            "request_id",
            "request_day",
            status.otherwise("refused").alias("status"),
            "var",
        )
    )
