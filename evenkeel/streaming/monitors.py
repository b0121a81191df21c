"""Streaming jobs that maintain sketches, variances and alerts from vector increments.

Updates count exactly once however late they arrive, and small batches rewrite only affected rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    flatten,
    lit,
    to_date,
    when,
    zeroifnull,
)

from evenkeel.functions.sketches import estimate, increment_sketch
from evenkeel.functions.vectors import add_at, variance
from evenkeel.kernels.count_min import DEFAULT_SKETCH, CountMin
from evenkeel.operators import updates as feed
from evenkeel.operators.joins import Lookup, prefilter
from evenkeel.operators.requests import prefilter_requested_rows
from evenkeel.operators.search import TRIPLE_IDS
from evenkeel.operators.sketches import sketch_build, sketch_merge
from evenkeel.session import run_concurrently
from evenkeel.sources.folders import materialize
from evenkeel.sources.journal import Batch, Table
from evenkeel.sources.tables import SCHEMAS, repartition_small_scan
from evenkeel.streaming.runner import StreamJob

_SKETCH_FIELD = "sketch array<array<bigint>>"
_HOURS = range(24)

INCOMING_SKETCHES = Table(
    "sketches",
    f"vec_id string, updates bigint, {_SKETCH_FIELD}",
    ("vec_id",),
    index="vec_id",
)

VECTOR_STATS = Table(
    "vectors",
    "vec_id string, applied bigint, var_before double, var_after double, peak bigint, "
    "vec array<bigint>",
    key=("vec_id",),
    index="vec_id",
)

DAILY_STATS = Table(
    "days",
    "pool_id bigint, event_day date, on_time bigint, late bigint, var double, hourly array<bigint>",
    key=("pool_id", "event_day"),
)
LATE_UPDATES = Table("late_updates", f"{SCHEMAS['vector_updates']}, pool_id bigint")

STORE_SKETCHES = Table(
    "sketches",
    "vec_id string, pool_id bigint, vec_length int, sketch binary",
    key=("vec_id",),
    index="vec_id",
)
# One row per request and member vector.
WATCHED_TRIPLES = Table(
    "watched",
    "vec_id string, request_id bigint, ids array<string>, est_before double",
    index="vec_id",
)
ALERTS = Table(
    "alerts", "request_id bigint, est_before double, est double", ("request_id",)
)


def _build_updated_ids_lookup(increments: DataFrame) -> Lookup:
    return Lookup(increments.select("vec_id"), ["vec_id"], stored=True)


def _add_to_sketches(df: DataFrame, sketch_config: CountMin) -> DataFrame:
    """Add `feed.sketch_increments` to ``sketch``, treating a null sketch as all zeros."""
    width = sketch_config.width
    before = coalesce(
        flatten("sketch"), array_repeat(lit(0), sketch_config.depth * width)
    )
    after = array(
        *(F.slice("cells", r * width + 1, width) for r in range(sketch_config.depth))
    )
    return df.withColumn("cells", add_at(before, "increments")).withColumn(
        "sketch", after
    )


def sketch_incoming_load(
    updates: DataFrame, sketch_config: CountMin = DEFAULT_SKETCH
) -> StreamJob:
    """Maintain a sketch and a count of the increments for each id, without storing vectors."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        increments = feed.sketch_increments(
            feed.complete_updates(batch_df), sketch_config
        )
        existing = prefilter(
            batch.journal.read(INCOMING_SKETCHES), batch_df.select("vec_id")
        )
        existing = existing.withColumnRenamed("updates", "earlier")
        joined = existing.join(increments.hint("merge"), "vec_id", "right")
        with_counts = joined.withColumn(
            "updates", col("updates") + zeroifnull("earlier")
        )
        batch.merge(INCOMING_SKETCHES, _add_to_sketches(with_counts, sketch_config))

    return StreamJob(
        updates.select(feed.INCREMENT_COLUMNS), process_batch, unique="update_id"
    )


def track_vector_variance(updates: DataFrame, store: DataFrame) -> StreamJob:
    """Maintain the exact variance and peak of every stored vector that has received an update."""
    lengths = feed.usable_lengths(store)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_updates = feed.applicable_updates(batch_df, lengths)
        increments = materialize(feed.increments_per_vector(valid_updates))
        updated_ids = _build_updated_ids_lookup(increments)
        tracked = updated_ids.join(batch.journal.read(VECTOR_STATS), "semi").drop(
            "var_after", "peak"
        )
        untracked = updated_ids.join(store, "semi").join(
            tracked.hint("merge"), "vec_id", "anti"
        )
        initial_stats = untracked.withColumns(
            {"applied": lit(0), "var_before": variance()}
        )
        vectors = tracked.unionByName(initial_stats.select(tracked.columns))
        updated_vectors = feed.add_increments(
            vectors.join(increments.hint("merge"), "vec_id")
        )
        metrics = {"var_after": variance(), "peak": array_max("vec")}
        batch.merge(VECTOR_STATS, updated_vectors.withColumns(metrics))

    return StreamJob(
        updates.select(feed.INCREMENT_COLUMNS), process_batch, unique="update_id"
    )


def track_daily_variance(updates: DataFrame, store: DataFrame) -> StreamJob:
    """Maintain the variance of hourly totals per pool and event date.

    Lateness depends on each update's arrival time rather than a watermark, so batch boundaries
    cannot change the result. Late updates are counted and stored separately, but not summed.
    """
    pool_lookup = Lookup(store.select("vec_id", "pool_id"), ["vec_id"])

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        enriched = pool_lookup.join(batch_df).withColumn(
            "event_day", to_date("event_at")
        )
        dates = batch_df.select(to_date("event_at").alias("event_day"))
        stats = _merge_daily_stats(
            enriched, prefilter(batch.journal.read(DAILY_STATS), dates)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: batch.merge(DAILY_STATS, stats),
            lambda: batch.append(LATE_UPDATES, enriched.filter(feed.is_late())),
        )

    non_null_updates = updates.dropna(subset=["vec_id", "amount", "event_at"])
    return StreamJob(non_null_updates, process_batch, unique="update_id")


def _merge_daily_stats(updates: DataFrame, existing_stats: DataFrame) -> DataFrame:
    """Aggregate updates into the existing daily statistics and return only the affected rows."""

    def sum_by_hour(amount_for: Callable[[int], Column]) -> Column:
        return array(*(zeroifnull(F.sum(amount_for(hour))) for hour in _HOURS)).alias(
            "hourly"
        )

    group_keys = list(DAILY_STATS.key)
    is_on_time = ~feed.is_late()
    batch_stats = (
        updates.withColumn("hour", when(is_on_time, F.hour("event_at")))
        .groupBy(group_keys)
        .agg(
            count_if(is_on_time).alias("on_time"),
            count_if(~is_on_time).alias("late"),
            sum_by_hour(lambda hour: when(col("hour") == hour, col("amount"))),
            lit(True).alias("touched"),
        )
    )
    return (
        existing_stats.unionByName(batch_stats, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            F.sum("on_time").alias("on_time"),
            F.sum("late").alias("late"),
            sum_by_hour(lambda hour: col("hourly")[hour]),
            bool_or("touched").alias("touched"),
        )
        .filter("touched")
        .withColumn("var", variance("hourly"))
    )


def monitor_triples(
    updates: DataFrame,
    requests: DataFrame,
    store: DataFrame,
    tau: float,
    sketch_config: CountMin = DEFAULT_SKETCH,
) -> StreamJob:
    """Maintain an alerts table of the valid requests whose sketch estimate exceeds ``tau``.

    Increments are applied to the member sketches. Each affected request is re-estimated, and its
    alert is inserted, updated or deleted. Sketches are stored as packed binary. A batch that
    changes most of them overwrites the table, which is cheaper than merge-on-read.
    """
    lengths = feed.usable_lengths(store)
    num_vectors = lengths.table.count()

    def initialize_tables(batch: Batch) -> None:
        vectors = repartition_small_scan(store, "vec_id")
        if "pool_id" not in vectors.columns:
            vectors = vectors.withColumn("pool_id", lit(None))
        vectors = vectors.select("vec_id", col("pool_id").try_cast("bigint"), "vec")
        sketches = batch.replace(
            STORE_SKETCHES, sketch_build(vectors, sketch_config, packed=True)
        )
        triples = requests.select(
            "request_id", array(*TRIPLE_IDS).alias("ids"), *TRIPLE_IDS
        )
        merged = sketch_merge(triples, sketches).withColumn(
            "est_before", estimate("sketch")
        )
        watched = batch.replace(
            WATCHED_TRIPLES, merged.withColumn("vec_id", explode("ids"))
        )
        watched = watched.filter("vec_id = ids[0]").withColumn("est", col("est_before"))
        batch.replace(ALERTS, watched.filter(col("est") > tau))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_updates = feed.applicable_updates(batch_df, lengths)
        increments = materialize(feed.increments_per_vector(valid_updates))
        updated_ids = _build_updated_ids_lookup(increments)
        existing = batch.journal.read(STORE_SKETCHES)
        write = batch.replace
        if 2 * increments.count() <= num_vectors:
            existing = updated_ids.join(existing, "semi")
            write = batch.merge
        joined = existing.join(increments.hint("merge"), "vec_id", "left")
        updated = joined.withColumn(
            "sketch", increment_sketch("sketch", "increments", sketch_config)
        )
        sketches = write(STORE_SKETCHES, updated)

        watched = batch.journal.read(WATCHED_TRIPLES)
        id_cols = [
            col("ids")[index].alias(name) for index, name in enumerate(TRIPLE_IDS)
        ]
        affected = updated_ids.join(watched, "semi").select(
            "request_id", "est_before", *id_cols
        )
        affected = materialize(affected.distinct())
        merged = sketch_merge(affected, prefilter_requested_rows(affected, sketches))
        estimates = materialize(
            merged.withColumn("est", estimate("sketch")).select(ALERTS.columns)
        )
        exceeds_tau = col("est") > tau
        batch.merge(
            ALERTS,
            estimates.filter(exceeds_tau),
            deletions=estimates.filter(~exceeds_tau),
        )

    return StreamJob(
        updates.select(feed.INCREMENT_COLUMNS),
        process_batch,
        initialize_tables,
        unique="update_id",
    )
