"""Distributed recursive file listing, for listings that may not fit on a single machine."""

import itertools
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sources.folders import Folder, materialize
from evenkeel.sources.tables import create_local_table

FOLDERS_PER_TASK = 500

_ENTRY_SCHEMA = "path string, bytes bigint, is_folder boolean"
_ENTRIES_PER_BATCH = 10_000
# Marker files and uncommitted output that writers leave next to the data files. These are not input.
_METADATA_NAME_PATTERN = re.compile(
    r"_SUCCESS|\..*\.crc|_temporary|_drafts|_spark_metadata"
)


def list_files(folder: Folder, folders_per_task: int = FOLDERS_PER_TASK) -> DataFrame:
    """Recursively list the relative ``path`` and ``bytes`` of all files, even hidden or empty ones.

    Each task traverses its assigned folders and up to ``folders_per_task`` more, then returns the
    unvisited ones. These are repartitioned for the next round, which distributes the work for any
    tree shape. Executors access the folder through Arrow. If only Hadoop can open it, the driver
    lists it instead, one page at a time.
    """
    spark, uri = folder.spark, folder.uri()
    if not folder.exists():
        raise FileNotFoundError(f"there is no folder {folder.path}")
    if not arrow_can_open(uri):
        pages = itertools.batched(_walk_with_hadoop(folder), _ENTRIES_PER_BATCH)
        page_dfs = [
            materialize(create_local_table(spark, page, _ENTRY_SCHEMA))
            for page in pages
        ]
        return _union_file_entries(
            page_dfs or [create_local_table(spark, [], _ENTRY_SCHEMA)]
        )
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _walk_with_arrow(uri, batch["path"].to_pylist(), folders_per_task)
            for page in itertools.batched(entries, _ENTRIES_PER_BATCH):
                yield pa.record_batch(list(zip(*page)), schema)

    listing_dfs = []
    pending_df = spark.range(0, 1, 1, 1).select(lit("").alias("path"))
    while True:
        listing_dfs.append(
            materialize(pending_df.mapInArrow(list_entries, _ENTRY_SCHEMA))
        )
        pending_df = listing_dfs[-1].where("is_folder")
        if pending_df.isEmpty():
            return _union_file_entries(listing_dfs)
        num_pending = pending_df.count()
        parallelism = spark.sparkContext.defaultParallelism
        pending_df = pending_df.repartition(
            max(num_pending // folders_per_task, min(num_pending, parallelism)), "path"
        )


def _union_file_entries(listing_dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, listing_dfs).where("NOT is_folder").drop("is_folder")


def arrow_can_open(uri: str) -> bool:
    """Return whether the URI points to a folder that Arrow can access."""
    try:
        file_system, root = fs.FileSystem.from_uri(uri)
        return file_system.get_file_info(root).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _walk_with_arrow(
    uri: str, folder_queue: list[str], max_extra_folders: int
) -> Iterable[tuple]:
    """Yield files breadth-first, followed by any unvisited folders.

    Visits the queued folders and at most ``max_extra_folders`` of their descendants.
    """
    file_system, root = fs.FileSystem.from_uri(uri)
    for path in itertools.islice(
        unvisited := iter(folder_queue), len(folder_queue) + max_extra_folders
    ):
        selector = fs.FileSelector(f"{root.rstrip('/')}/{path}", allow_not_found=True)
        for child in file_system.get_file_info(selector):
            if _METADATA_NAME_PATTERN.fullmatch(child.base_name):
                continue
            if child.type == fs.FileType.Directory:
                folder_queue.append(f"{path}{child.base_name}/")
            else:
                yield path + child.base_name, child.size, False
    yield from ((path, None, True) for path in unvisited)


def _walk_with_hadoop(folder: Folder, prefix: str = "") -> Iterable[tuple]:
    for name, size in folder.children():
        if _METADATA_NAME_PATTERN.fullmatch(name):
            continue
        if size is None:
            yield from _walk_with_hadoop(folder / name, f"{prefix}{name}/")
        else:
            yield prefix + name, size, False
