"""Process the feed of single-element increments and aggregate event logs into vectors.

The feed may be heavily skewed towards one vector, so increments are pre-aggregated per position
before they are grouped by vector.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hour,
    inline,
    isnull,
    least,
    lit,
    size,
    struct,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from evenkeel.functions.columns import records
from evenkeel.functions.sketches import bucket
from evenkeel.functions.vectors import add_at, is_valid_vector
from evenkeel.kernels.count_min import CountMin
from evenkeel.operators.joins import Lookup
from evenkeel.operators.requests import usable_vectors
from evenkeel.sources.folders import materialize

HOURS_PER_WEEK = 168
# The update columns needed when timestamps are irrelevant.
INCREMENT_COLUMNS = ["update_id", "vec_id", "pos", "amount"]


def is_late() -> Column:
    """Return whether an update arrived more than 24 hours after its event time."""
    return expr("(arrived_at > event_at + INTERVAL 24 HOURS) IS TRUE")


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate increments. Deliveries with the same ``update_id`` are exact duplicates."""
    return updates.select(INCREMENT_COLUMNS).distinct()


def complete_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with a vector id, non-negative position and amount, setting ``updates`` to 1."""
    complete = updates.filter("vec_id IS NOT NULL AND pos >= 0 AND amount IS NOT NULL")
    return complete.withColumn("updates", lit(1))


def applicable_updates(updates: DataFrame, lengths: Lookup) -> DataFrame:
    """Return the `complete_updates` whose position is in bounds according to `usable_lengths`."""
    return lengths.join(complete_updates(updates)).filter("pos < vec_length")


def usable_lengths(store: DataFrame) -> Lookup:
    """Return a lookup of each usable vector's ``vec_length``."""
    return Lookup(usable_vectors(store).select("vec_id", "vec_length"), ["vec_id"])


def position_sums(updates: DataFrame) -> DataFrame:
    """Sum ``amount`` and ``updates`` by ``vec_id`` and ``pos``."""
    sums = F.sum("amount").alias("amount"), F.sum("updates").alias("updates")
    return updates.groupBy("vec_id", "pos").agg(*sums)


def increments_per_vector(updates: DataFrame) -> DataFrame:
    """Collect applicable updates into each vector's ``increments``, at most one per element."""
    increments = collect_list(struct("pos", "amount")).alias("increments")
    by_vector = position_sums(updates).groupBy("vec_id")
    return by_vector.agg(increments, F.sum("updates").alias("updates"))


def add_increments(vectors: DataFrame) -> DataFrame:
    """Apply ``increments`` to ``vec`` and add the ``updates`` count to ``applied``."""
    updated_cols = {
        "vec": add_at("vec", "increments"),
        "applied": col("applied") + zeroifnull("updates"),
    }
    return vectors.withColumns(updated_cols).drop("increments", "updates")


def _cells(sketch: CountMin) -> list[Column]:
    """Return the flattened index of the counter for ``pos`` in each sketch row."""
    width = sketch.width
    return [
        r * width + bucket(col("pos"), row, width) for r, row in enumerate(sketch.rows)
    ]


def sketch_increments(updates: DataFrame, sketch: CountMin) -> DataFrame:
    """Collect complete updates into ``increments`` for each vector's flattened sketch."""
    cells = records(
        {"pos": cell, "updates": col("updates") * int(r == 0)}
        for r, cell in enumerate(_cells(sketch))
    )
    return increments_per_vector(updates.select("vec_id", "amount", inline(cells)))


def classify_updates(updates: DataFrame, store: DataFrame) -> DataFrame:
    """Deduplicate updates, adding a ``deliveries`` count and the first ``status`` that applies."""
    usable_length = when(is_valid_vector(), size("vec")).otherwise(0)
    lengths = store.select("vec_id", usable_length.alias("length"))
    status = (
        when(expr("vec_id IS NULL OR pos IS NULL OR amount IS NULL"), "incomplete")
        .when(isnull("length"), "unknown_vector")
        .when(col("length") == 0, "bad_vector")
        .when(expr("pos < 0 OR pos >= length"), "bad_position")
        .otherwise("ok")
    )
    classified = (
        Lookup(lengths, ["vec_id"]).join(updates, "left").withColumn("status", status)
    )
    return classified.groupBy(*updates.columns, "status").agg(
        count("*").alias("deliveries")
    )


def daily_audit(classified: DataFrame) -> DataFrame:
    """Count ``deliveries``, ``updates`` and ``late`` updates per ``arrival_day`` and ``status``."""
    return classified.groupBy(to_date("arrived_at").alias("arrival_day"), "status").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("updates"),
        count_if(is_late()).alias("late"),
    )


def peak_positions(updates: DataFrame, percent: int, sketch: CountMin) -> DataFrame:
    """Find heavy hitters: positions estimated at ``percent`` or more of the vector's ``total``.

    Only positive increments count, so ``est`` never underestimates and there are no false
    negatives. The first pass finds the few heavy counters in each sketch. The second keeps the
    positions whose counter is heavy in every row, so no per-position state is stored.
    """
    positive_updates = updates.filter("amount > 0").select(INCREMENT_COLUMNS)
    cells = explode(array(*_cells(sketch)))
    total = expr(f"sum(counter) OVER (PARTITION BY vec_id) div {sketch.depth}")
    heavy_counters = materialize(
        complete_updates(deduplicate_updates(positive_updates))
        .withColumn("cell", cells)
        .groupBy("vec_id", "cell")
        .agg(F.sum("amount").alias("counter"))
        .withColumn("total", total)
        .filter(col("counter") * 100 >= col("total") * percent)
    )
    counter_lookup = Lookup(heavy_counters, ["vec_id", "cell"])
    peaks = complete_updates(positive_updates).withColumn("est", lit(None))
    for cell in _cells(sketch):
        peaks = counter_lookup.join(
            peaks.drop("counter", "total").withColumn("cell", cell)
        )
        peaks = peaks.withColumn("est", least("est", "counter"))
    return peaks.select("vec_id", "pos", "total", "est").distinct()


def weekly_activity(events: DataFrame) -> DataFrame:
    """Build each user's ``vec`` of distinct event counts by hour of the week, from Monday 00:00."""
    hourly_counts = (
        events.dropna(subset=["user_id", "ts"])
        .groupBy("user_id", (weekday("ts") * 24 + hour("ts")).alias("pos"))
        .agg(count_distinct("event_id").alias("amount"))
    )
    zero_vector = array_repeat(lit(0), HOURS_PER_WEEK)
    users = hourly_counts.groupBy("user_id").agg(
        collect_list(struct("pos", "amount")).alias("hours")
    )
    return users.select("user_id", add_at(zero_vector, "hours").alias("vec"))
