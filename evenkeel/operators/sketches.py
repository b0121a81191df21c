"""Build, merge and inspect Count-Min sketches.

The reports accept the output of `sketch_build` or a vector table, which they sketch on the fly.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import StructType

from evenkeel.functions import sketches
from evenkeel.functions.columns import binomial_coefficient, records
from evenkeel.functions.vectors import format_vector
from evenkeel.kernels import bit_packing
from evenkeel.kernels.arrays import as_lists, chunk_slices, group_row_indices
from evenkeel.kernels.count_min import CountMin
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup
from evenkeel.operators.ordering import running_totals
from evenkeel.operators.requests import map_valid_requests, usable_vectors
from evenkeel.sources.folders import materialize

_SKETCH_COLUMNS = ("eps", "width", "depth", "sketch")
_SKETCH_SCHEMA = "eps double, width int, depth int, sketch {}"
_COUNTERS_TYPE = "array<array<bigint>>"


def sketch_build(
    vectors: DataFrame, *shapes: CountMin, trimmed: bool = False, packed: bool = False
) -> DataFrame:
    """Replace each usable ``vec`` with its ``vec_length`` and ``sketch``, one row per shape.

    ``eps``, ``width`` and ``depth`` identify the shape. Prefer ``trimmed`` for wide sketches and
    ``packed`` for large tables, which greatly reduces memory use in merges, searches and reports.
    Sketches are many times larger than their vectors, so each task emits them in small batches.
    """
    valid_vectors = usable_vectors(vectors)
    sketch_fields = StructType.fromDDL(
        _SKETCH_SCHEMA.format("binary" if packed else _COUNTERS_TYPE)
    )
    schema = StructType([*valid_vectors.drop("vec").schema, *sketch_fields])

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vec_length"].to_numpy().astype("int64")
            for shape in shapes:
                widths = lengths if trimmed else lengths.clip(shape.width)
                shape_values = float(shape.eps), *pa.array(
                    [shape.width, shape.depth], pa.int32()
                )
                for chunk in chunk_slices(shape.depth * widths):
                    rows = batch[chunk]
                    shape_cols = [pa.repeat(value, len(rows)) for value in shape_values]
                    sketch_array = sketches.build_sketch_array(
                        rows["vec"], shape, trimmed, packed
                    )
                    columns = [
                        *rows.drop_columns("vec").columns,
                        *shape_cols,
                        sketch_array,
                    ]
                    yield pa.record_batch(columns, names=schema.names)

    return valid_vectors.mapInArrow(build_sketches, schema)


def sketch_rows_as_text(sketch_df: DataFrame) -> DataFrame:
    """Explode ``sketch`` into one row per sketch row ``r``, with the ``counters`` as text."""
    # A non-outer explode would evaluate the sketch two more times to check that it is not empty.
    rows = sketch_df.select("*", posexplode_outer("sketch").alias("r", "counters"))
    return rows.drop("sketch").withColumn("counters", format_vector("counters"))


def _with_packed_sketches(sketch_df: DataFrame) -> DataFrame:
    if sketches.has_packed_sketches(sketch_df):
        return sketch_df
    return sketch_df.withColumn("sketch", sketches.packed("sketch"))


def sketch_merge(requests: DataFrame, sketch_df: DataFrame) -> DataFrame:
    """Replace the three ids of each valid request with the sum of their sketches.

    The sketches may be packed, but the sums never are. Both tables are read more than once.
    """

    def merge_sketches(
        request_batch: pa.RecordBatch, members: list[pa.Array]
    ) -> Iterator[pa.RecordBatch]:
        for indices in group_row_indices(request_batch["vec_length"].to_numpy()):
            packed = [member.take(indices) for member in members]
            for chunk in bit_packing.packed_chunk_slices(packed[0]):
                sums = sum(bit_packing.unpack(member[chunk]) for member in packed)
                yield request_batch.take(indices[chunk]).append_column(
                    "sketch", as_lists(sums)
                )

    return map_valid_requests(
        requests,
        _with_packed_sketches(sketch_df),
        "sketch",
        merge_sketches,
        f"sketch {_COUNTERS_TYPE}",
    )


def sketch_rollup(sketch_df: DataFrame, pools: DataFrame) -> DataFrame:
    """Estimate the variance of the combined load of every pool, every site and the whole store.

    Sketches are merged by pool first, then rolled up into the larger groups. Each task
    pre-aggregates before the shuffle, so even the global aggregate is spread over many tasks.
    """
    site_lookup = Lookup(pools.select("pool_id", "site"), ["pool_id"])
    name_by_scope = {
        "pool": col("pool_id").cast("string"),
        "site": col("site"),
        "all": "all",
    }
    scopes = records(
        {"scope": scope, "name": name} for scope, name in name_by_scope.items()
    )
    group_keys = ["scope", "name", "vec_length"]
    vector_sketches = _with_packed_sketches(sketch_df).withColumn(
        "vectors", lit(1).cast("bigint")
    )
    pool_sketches = materialize(
        _merge_sketches_by(vector_sketches, ["pool_id", "vec_length"])
    )
    scoped_sketches = (
        site_lookup.join(pool_sketches, "left")
        .select("*", inline(scopes))
        .filter(isnotnull("name"))
    )
    estimate = sketches.packed_estimate("sketch").alias("est")
    return _merge_sketches_by(scoped_sketches, group_keys).select(
        *group_keys, "vectors", estimate
    )


def _merge_sketches_by(sketch_df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum each group's ``vectors`` and packed ``sketch``, with one batch in memory at a time."""

    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        if len(batch) == 1:
            return batch
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", [np.arange(len(batch))]
        )
        grouped = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "list")]
        )
        groups = [indices.values.to_numpy() for indices in grouped["row_list"]]
        counts = batch["vectors"].to_numpy()
        packed = batch["sketch"]
        key_cols = batch.select(keys).take([indices[0] for indices in groups]).columns
        vector_counts = pa.array([counts[indices].sum() for indices in groups])
        sums = pa.concat_arrays(
            [bit_packing.sum_packed(packed.take(indices)) for indices in groups]
        )
        return pa.record_batch([*key_cols, vector_counts, sums], schema=batch.schema)

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(merge_batch, batches)

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield reduce(
            lambda *pair: merge_batch(pa.concat_batches(pair)), merge_batches(batches)
        )

    rows = sketch_df.select(*keys, "vectors", "sketch")
    partial_sums = rows.mapInArrow(merge_batches, rows.schema)
    return partial_sums.groupBy(keys).applyInArrow(merge_group, rows.schema)


def _label_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a row's vector or sketch."""
    return df.drop("vec", "vec_length", *_SKETCH_COLUMNS).columns


def _compute_sketch_metrics(df: DataFrame, shapes: Sequence[CountMin]) -> DataFrame:
    """Return the `sketches.compute_sketch_stats` fields and ``zeros`` per vector and shape."""
    passthrough_cols = [*_label_columns(df), "vec_length"]
    if "sketch" in df.columns:
        matching_sketches = df.filter(has_shape(shapes)).withColumnRenamed("width", "w")
        stats_df = matching_sketches.withColumn(
            "figures", sketches.stored_sketch_stats("sketch")
        )
    else:
        stats_col = inline(sketches.compute_sketch_stats("vec", shapes))
        stats_df = usable_vectors(df).select(*passthrough_cols, stats_col)
    zeros = size("moments") * col("w").cast("bigint") - col("filled")
    return stats_df.select(*passthrough_cols, "eps", "w", "figures.*").withColumn(
        "zeros", zeros
    )


def has_shape(shapes: Sequence[CountMin]) -> Column:
    """Check whether a stored sketch has the ``width`` and ``depth`` of one of the shapes."""
    return expr(" OR ".join(f"width = {s.width} AND depth = {s.depth}" for s in shapes))


def sketch_second_moment(df: DataFrame, shape: CountMin) -> DataFrame:
    """Estimate each vector's sum of squares from the first ``depth`` rows, for every depth."""
    depths = explode(sequence(lit(1), lit(shape.depth)))
    min_moment = array_min(F.slice("moments", 1, col("depth"))).alias("second_moment")
    metrics = _compute_sketch_metrics(df, [shape]).withColumn("depth", depths)
    return metrics.select(*_label_columns(df), "depth", min_moment)


def sketch_estimates(df: DataFrame, shapes: Sequence[CountMin]) -> DataFrame:
    """Estimate each vector's ``second_moment`` and variance (``est``) for every sketch shape."""
    min_moment = array_min("moments")
    estimate = sketches.variance_from_moments(
        min_moment, col("total"), col("vec_length")
    )
    estimate_cols = min_moment.alias("second_moment"), estimate.alias("est")
    return _compute_sketch_metrics(df, shapes).select(
        *_label_columns(df), "eps", "w", *estimate_cols
    )


def sketch_variance(df: DataFrame, shapes: Sequence[CountMin]) -> DataFrame:
    """Estimate each vector's variance (``est``) for every sketch shape."""
    return sketch_estimates(df, shapes).drop("second_moment")


def sketch_sparsity(cohorts: Cohorts, shapes: Sequence[CountMin]) -> DataFrame:
    """Average the number of zero counters over each group's vectors and its triples' ``z_id``.

    Triples are counted as ``candidates`` without being enumerated: a vector is the last member of
    one triple per pair of distinct smaller ids, and running totals in id order count those pairs.
    """
    cohort_keys = [*cohorts.keys, "vec_length", "eps"]
    id_totals = materialize(
        _compute_sketch_metrics(cohorts.vectors, shapes)
        .groupBy(*cohort_keys, "id")
        .agg(count("*").alias("copies"), F.sum("zeros").alias("zeros"))
    )
    copies = col("copies")
    zeros = col("zeros")
    pairs = col("pairs")
    cumulative = running_totals(
        id_totals,
        cohort_keys,
        ["id"],
        {"seen": copies, "twins": binomial_coefficient(copies, 2)},
    )
    preceding_pairs = binomial_coefficient(col("seen") - copies, 2) - (
        col("twins") - binomial_coefficient(copies, 2)
    )
    num_candidates = F.sum(pairs * copies)
    weighted_zeros = F.sum(pairs * zeros).cast("double")
    return (
        cumulative.withColumn("pairs", preceding_pairs)
        .groupBy(*cohorts.keys, "eps")
        .agg(
            num_candidates.alias("candidates"),
            (F.sum(zeros) / F.sum(copies)).alias("vector_mean_zeros"),
            try_divide(weighted_zeros, num_candidates).alias("triple_mean_zeros"),
        )
    )


def hash_audit(vectors: DataFrame, shapes: Sequence[CountMin]) -> DataFrame:
    """Report bucket statistics for each hash row ``r`` and each vector length in the input.

    ``used`` counts occupied buckets and ``max_load`` is the most positions in one bucket. ``wins``
    counts the vectors whose estimate comes from this row (the first with the minimum moment).
    """
    best_row = (
        (array_position("moments", array_min("moments")) - 1).cast("int").alias("r")
    )
    metrics = _compute_sketch_metrics(vectors.select("vec"), shapes)
    win_counts = materialize(
        metrics.groupBy("vec_length", "eps", best_row).agg(count("*").alias("wins"))
    )
    buckets = records(
        {
            "eps": shape.eps,
            "r": r,
            "bucket": sketches.bucket(col("pos"), row, shape.width),
        }
        for shape in shapes
        for r, row in enumerate(shape.rows)
    )
    bucket_loads = (
        win_counts.select("vec_length")
        .distinct()
        .withColumn("pos", expr("explode(sequence(0, vec_length - 1))"))
        .select("vec_length", inline(buckets))
        .groupBy("vec_length", "eps", "r", "bucket")
        .count()
    )
    return (
        bucket_loads.unionByName(win_counts, allowMissingColumns=True)
        .groupBy("vec_length", "eps", "r")
        .agg(
            count("bucket").cast("int").alias("used"),
            F.max("count").cast("int").alias("max_load"),
            zeroifnull(F.sum("wins")).alias("wins"),
        )
    )
