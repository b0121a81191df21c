"""Write a stream to a journal with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenkeel.session import WIDE_ROW_SETTINGS, use_default_settings
from evenkeel.sources.journal import Batch, Journal
from evenkeel.sources.vector_files import get_listing_settings

# Deduplication state grows without bound, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming source and the handler that writes each of its micro-batches.

    ``prepare`` writes batch 0 before any input, and micro-batch ``n`` becomes batch ``n + 1``.
    Spark replays any micro-batch it has not marked as committed. If the journal already has that
    batch, it is skipped; otherwise no output from the first attempt is visible.

    If ``unique`` is set, rows are deduplicated on that column, keeping the first. Duplicates can
    arrive at any time, so the keys are kept in Spark's state store without a watermark.
    """

    source: DataFrame
    process: Callable[[DataFrame, Batch], None]
    prepare: Callable[[Batch], None] | None = None
    unique: str | None = None

    def start(self, journal: Journal, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or use availableNow if unset."""
        if self.prepare and not journal.batches():
            with journal.batch(0) as batch:
                self.prepare(batch)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id + 1 not in journal.batches():
                with journal.batch(batch_id + 1) as batch:
                    self.process(batch_df, batch)

        def stage_and_commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Consuming the rows commits the state, so read them once and in full, even if
            # the batch is skipped or the optimizer could prune the read.
            with journal.folder.draft() as staging_dir:
                commit_batch((staging_dir / "input").write(batch_df), batch_id)

        if self.unique:
            deduplicated = _deduplicate_locally(
                self.source, self.unique
            ).dropDuplicates([self.unique])
            writer = deduplicated.writeStream.foreachBatch(stage_and_commit_batch)
        else:
            writer = self.source.writeStream.foreachBatch(commit_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = journal.folder / "_stream"
        with use_default_settings(
            self.source.sparkSession, _ROCKSDB_STATE_SETTINGS | WIDE_ROW_SETTINGS
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir.path)
                .start()
            )

    def run(self, journal: Journal) -> Journal:
        """Process all available input and return the journal."""
        spark = self.source.sparkSession
        with use_default_settings(
            spark, get_listing_settings(spark) | WIDE_ROW_SETTINGS
        ):
            self.start(journal).awaitTermination()
        return journal


def _deduplicate_locally(stream: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate within each Arrow batch, so that a hot key does not skew the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key_col], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema)
