"""Parquet tables that are committed together in numbered batches.

``batch=7/<table>`` holds a full snapshot and ``batch=7/<table>.changes`` holds that batch's
changes. A batch is committed with a single rename, so an interrupted job leaves the previous state
readable and can tell on restart exactly which batches were committed.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from evenkeel.sources.folders import Folder
from evenkeel.sources.tables import create_local_table

_CHANGES_SUFFIX = ".changes"


@dataclass(frozen=True)
class Table:
    """A journal table definition. With a ``key``, newer rows replace older rows with the same key.

    Snapshots are sorted by ``index`` within partitions to enable data skipping on that column.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    index: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return StructType.fromDDL(self.schema).names


def _parse_batch_number(path: str) -> int:
    return int(re.findall(r"/batch=(\d+)", path)[-1])


def _get_latest_rows(table: Table, layers: list[DataFrame]) -> DataFrame:
    """Return the latest row for each key, excluding deleted keys.

    Within a layer, an upsert takes precedence over a delete. Only the change layers are ranked;
    changed keys are removed from the base snapshot with an anti join.
    """
    base_df, *change_layers = layers
    numbered_layers = [
        layer_df.withColumn("layer", lit(index))
        for index, layer_df in enumerate(change_layers)
    ]
    changes_df = reduce(DataFrame.unionByName, numbered_layers)
    unchanged_df = base_df.join(changes_df, list(table.key), "anti")
    if len(change_layers) > 1:
        recency_window = Window.partitionBy(*table.key).orderBy(
            desc("layer"), "deleted"
        )
        changes_df = changes_df.withColumn(
            "age", row_number().over(recency_window)
        ).filter("age = 1")
    columns = table.columns
    return unchanged_df.select(columns).union(
        changes_df.filter("NOT deleted").select(columns)
    )


@dataclass(frozen=True)
class Journal:
    """A log of committed batches in a folder. Supports only one writer at a time.

    A keyed table is compacted into a snapshot after ``max_layers`` batches to keep reads cheap.
    """

    folder: Folder
    max_layers: int = 16
    _own_batches: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(map(_parse_batch_number, self.folder.glob("batch=*")))

    def paths(self, table_name: str) -> list[str]:
        """Return the paths of a table's latest snapshot and all subsequent changes."""
        paths = sorted(
            self.folder.glob(f"batch=*/{{{table_name},{table_name}{_CHANGES_SUFFIX}}}"),
            key=_parse_batch_number,
        )
        snapshot_indices = [
            index
            for index, path in enumerate(paths)
            if not path.endswith(_CHANGES_SUFFIX)
        ]
        return paths[max(snapshot_indices, default=0) :]

    def layers(self, table: Table) -> list[DataFrame]:
        """Read a keyed table's layers, oldest first, with tombstones flagged as ``deleted``."""
        reader = self.folder.spark.read.schema(f"{table.schema}, deleted boolean")
        return [reader.parquet(path) for path in self.paths(table.name)]

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the last committed batch."""
        spark = self.folder.spark
        paths = self.paths(table.name)
        if not paths:
            return create_local_table(spark, [], table.schema)
        if table.key and len(paths) > 1:
            return _get_latest_rows(table, self.layers(table))
        return spark.read.schema(table.schema).parquet(*paths)

    @contextmanager
    def batch(self, batch_number: int | None = None) -> Iterator["Batch"]:
        """Open a batch (the next one by default) and commit it if the block exits normally."""
        if batch_number is None:
            batch_number = max(self.batches(), default=-1) + 1
        with self.folder.publish(f"batch={batch_number}") as staging_folder:
            yield Batch(self, staging_folder)
        self._own_batches.add(batch_number)

    def retire(self, table_name: str) -> None:
        """Delete a table's superseded snapshots that were committed by this instance.

        Superseded snapshots from earlier runs are left in place and ignored by readers.
        """
        base_batch_number = min(
            map(_parse_batch_number, self.paths(table_name)), default=0
        )
        for batch_number in self._own_batches:
            if batch_number < base_batch_number:
                (self.folder / f"batch={batch_number}" / table_name)._discard()


@dataclass(frozen=True)
class Batch:
    """An uncommitted batch. DataFrames returned by its methods are readable only until commit."""

    journal: Journal
    folder: Folder

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table and read them back."""
        return (self.folder / (table.name + _CHANGES_SUFFIX)).write(
            df.select(table.columns)
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table with a new snapshot and read it back."""
        df = df.select(table.columns)
        sorted_df = df.sortWithinPartitions(table.index) if table.index else df
        return (self.folder / table.name).write(sorted_df)

    def merge(
        self, table: Table, upserts: DataFrame, deletions: DataFrame | None = None
    ) -> DataFrame:
        """Apply deletions, then upserts, and return the resulting table."""
        layers = self.journal.layers(table)
        if not layers:
            return self.replace(table, upserts)
        changes_df = upserts.select(*table.columns, lit(False).alias("deleted"))
        if deletions is not None:
            tombstones_df = deletions.select(*table.key, lit(True).alias("deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if len(layers) >= self.journal.max_layers:
            return self.replace(table, _get_latest_rows(table, [*layers, changes_df]))
        written_df = (self.folder / (table.name + _CHANGES_SUFFIX)).write(changes_df)
        return _get_latest_rows(table, [*layers, written_df])
