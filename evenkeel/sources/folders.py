"""Folder operations on Hadoop-compatible file systems, shared scratch space and checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from evenkeel.session import use_default_settings

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Checkpoints that `materialize` has created on this thread within the innermost active
# `materialize_with_cleanup` call.
_INTERMEDIATE_CHECKPOINTS: ContextVar[list[DataFrame] | None] = ContextVar(
    "steps", default=None
)


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. Existing data is never overwritten."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether the folder exists."""
        file_system, path = self._locate()
        return file_system.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, for use by libraries other than Hadoop."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def children(self) -> Iterator[tuple[str, int | None]]:
        """Yield each entry's name and size in bytes. The size is None for subfolders."""
        file_system, path = self._locate()
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            entry = entries.next()
            yield entry.getPath().getName(), (
                None if entry.isDirectory() else entry.getLen()
            )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a Hadoop glob pattern."""
        file_system, path = (self / pattern)._locate()
        return [
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        ]

    def write(self, df: DataFrame) -> DataFrame:
        """Write a new Parquet table to this folder and read it back."""
        df.write.parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def read(self) -> DataFrame:
        """Read the Parquet table in this folder."""
        return self.spark.read.parquet(self.path)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder and delete it on exit."""
        staging_folder = self / "_drafts" / uuid.uuid4().hex
        file_system, path = staging_folder._locate()
        file_system.mkdirs(path)
        try:
            yield staging_folder
        finally:
            staging_folder._discard()

    def _discard(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current run."""
        file_system, path = self._locate()
        file_system.delete(path, True)

    @contextmanager
    def publish(self, name: str) -> Iterator[Folder]:
        """Yield a staging folder, then commit it as the subfolder ``name`` with a single rename.

        Readers never see partial output, so any subfolder that exists is complete.
        """
        file_system, target_path = (self / name)._locate()
        with self.draft() as staging_folder:
            yield staging_folder
            if file_system.exists(target_path) or not file_system.rename(
                staging_folder._locate()[1], target_path
            ):
                raise FileExistsError(f"could not publish {name} in {self.path}")


def _ensure_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint root, setting it on the SparkContext if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="evenkeel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``."""
    return (
        Folder(spark, _ensure_checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss.

    The upstream shuffle files are not needed afterwards, so shuffle cleanup is enabled.
    """
    _ensure_checkpoint_root(df.sparkSession)
    # Spark reads this setting when a DataFrame is created, not when it is executed.
    with use_default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df = df.select("*")
    checkpoint_df = df.checkpoint()
    if (checkpoints := _INTERMEDIATE_CHECKPOINTS.get()) is not None:
        checkpoints.append(checkpoint_df)
    return checkpoint_df


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate checkpoints.

    Spark only cleans up checkpoints after a garbage collection, which may not run for 30 minutes.
    No other DataFrame created by ``build_fn`` may be used afterwards.
    """
    checkpoints = []
    outer_checkpoints = _INTERMEDIATE_CHECKPOINTS.get()
    _INTERMEDIATE_CHECKPOINTS.set(checkpoints)
    try:
        materialize(build_fn())
        result_df = checkpoints.pop()
    finally:
        _INTERMEDIATE_CHECKPOINTS.set(outer_checkpoints)
        for checkpoint_df in checkpoints:
            path = (
                checkpoint_df._jdf.queryExecution()
                .analyzed()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            Folder(checkpoint_df.sparkSession, path)._discard()
    if outer_checkpoints is not None:
        outer_checkpoints.append(result_df)
    return result_df
