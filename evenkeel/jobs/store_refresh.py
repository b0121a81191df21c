"""Incrementally refresh the vector store from its change and update feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from evenkeel.operators import updates as feed
from evenkeel.operators.changes import as_changes, latest_changes
from evenkeel.operators.requests import usable_vectors
from evenkeel.session import run_concurrently
from evenkeel.sources.folders import Folder
from evenkeel.sources.journal import Journal, Table
from evenkeel.sources.tables import SCHEMAS

# The latest change per vector. Deletes are kept as tombstones to supersede late-arriving changes.
MERGED_STORE = Table("store", SCHEMAS["vector_changes"], key=("vec_id",))

REFRESHED = Table(
    "vectors",
    "vec_id string, pool_id bigint, applied bigint, vec array<bigint>",
    key=("vec_id",),
)
PROCESSED_UPDATES = Table(
    "seen_updates", "update_id bigint, vec_id string, pos int, amount int"
)


def upsert_changes(store: DataFrame, changes: DataFrame, journal: Journal) -> DataFrame:
    """Upsert a change feed into the journal's store and return the non-deleted vectors.

    The first call initializes from ``store``; later calls write only the vectors in ``changes``.
    Batches may arrive out of order, and replaying them is idempotent.
    """
    changed_ids = changes.select("vec_id").distinct()
    if journal.batches():
        existing = journal.read(MERGED_STORE).join(changed_ids, "vec_id", "semi")
        upserts = latest_changes(existing.unionByName(changes))
    else:
        unchanged = as_changes(store.join(changed_ids, "vec_id", "anti"))
        upserts = unchanged.unionByName(latest_changes(changes))
    with journal.batch() as batch:
        batch.merge(MERGED_STORE, upserts)
    return journal.read(MERGED_STORE).filter(~col("is_delete")).drop("is_delete")


def apply_updates(store: DataFrame, updates: DataFrame, journal: Journal) -> DataFrame:
    """Apply unprocessed increments to the journal's vectors and return the refreshed table.

    The first call initializes from the usable vectors in ``store``; later calls write only the
    vectors that change. ``applied`` counts the increments applied to each vector.
    """
    if journal.batches():
        vectors = journal.read(REFRESHED)
        join_type = "inner"
    else:
        vectors = usable_vectors(store).withColumn("applied", lit(0))
        join_type = "left"
    new_updates = feed.deduplicate_updates(updates).join(
        journal.read(PROCESSED_UPDATES), "update_id", "anti"
    )
    with journal.batch() as batch:
        appended_updates, lengths = run_concurrently(
            store.sparkSession,
            lambda: batch.append(PROCESSED_UPDATES, new_updates),
            lambda: feed.usable_lengths(store),
        )
        increments = feed.increments_per_vector(
            feed.applicable_updates(appended_updates, lengths)
        )
        joined = vectors.join(increments.hint("merge"), "vec_id", join_type)
        batch.merge(REFRESHED, feed.add_increments(joined))
    return journal.read(REFRESHED)


def audit_updates(store: DataFrame, updates: DataFrame, output: Folder) -> DataFrame:
    """Write invalid updates to ``quarantine`` and return the counts per day and status."""
    classified = feed.classify_updates(updates, store)
    (output / "quarantine").write(classified.filter(col("status") != "ok"))
    return feed.daily_audit(classified)
