"""Ranks and running totals within groups, without sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from evenkeel.operators.joins import Lookup
from evenkeel.sources.folders import materialize

MAX_WINDOW_ROWS = 200_000


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in column ``rank``.

    Spark also applies the limit before the shuffle, so each task sends up to ``k`` rows per group.
    """
    if not keys:
        rows = rows.orderBy(*order).limit(k)
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank, row_number().over(window)).filter(col(rank) <= k)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    If any group exceeds ``max_window_rows``, the rows are range-partitioned. Each partition is
    summed independently and then offset by the group's totals from preceding partitions. ``rows``
    is read more than once, so it should be materialized.
    """

    def add_running_sums(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns(
            {name: F.sum(expr).over(frame) for name, expr in totals.items()}
        )

    if rows.groupBy(*keys).count().filter(col("count") > max_window_rows).isEmpty():
        return add_running_sums(rows, *keys)

    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "part", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "part")
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .select(
            *keys,
            "part",
            *(F.sum(n).over(preceding).alias(f"{n}_offset") for n in totals),
        )
        .dropna()
    )
    summed = Lookup(offsets, [*keys, "part"]).join(
        add_running_sums(partitioned, *keys, "part"), "left"
    )
    total_cols = [
        (col(name) + zeroifnull(f"{name}_offset")).alias(name) for name in totals
    ]
    return summed.select(*rows.columns, *total_cols)


def predecessors(rows: DataFrame, key: str) -> DataFrame:
    """Pair each value of a unique ``key`` with the ``previous`` one in order (null for the first).

    The keys are range-partitioned, and only each partition's last key is passed to the next.
    """
    partitioned = (
        rows.select(key)
        .repartitionByRange(key)
        .withColumn("part", spark_partition_id())
    )
    partitioned = materialize(partitioned)
    boundary_keys = (
        partitioned.groupBy("part")
        .agg(F.max(key).alias("last"))
        .select("part", lag("last").over(Window.orderBy("part")).alias("handed_on"))
    )
    previous_in_partition = lag(key).over(Window.partitionBy("part").orderBy(key))
    return partitioned.join(broadcast(boundary_keys), "part").select(
        key, coalesce(previous_in_partition, "handed_on").alias("previous")
    )
