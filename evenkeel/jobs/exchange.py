"""Ingest vectors from text files into typed tables, and export them back to text."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)

from evenkeel.functions.vectors import format_vector_line, is_valid_vector
from evenkeel.operators import parsing
from evenkeel.session import use_default_settings, run_concurrently
from evenkeel.sources.folders import Folder, materialize
from evenkeel.sources.journal import Journal, Table
from evenkeel.sources.vector_files import (
    SMALL_FILE_SETTINGS,
    list_vector_parts,
    scan_text_below,
    scan_vector_parts,
    write_partitioned_lines,
)

VECTORS = Table("vectors", "file_name string, id string, vec array<int>")
QUARANTINE = Table(
    "quarantine",
    "file_name string, raw_line string, reason string, pos int, token string",
)
LOADED_FILES = Table(
    "files", "file_name string, loaded bigint, skipped bigint, quarantined bigint"
)
PARTS_PER_BATCH = 20_000

REJECTED = Table("refused", "vec_id string, pool_id bigint, status string")
_EXPORT_DIR = "pools"


def ingest_folder(
    folder: str, journal: Journal, parts_per_batch: int = PARTS_PER_BATCH
) -> DataFrame:
    """Incrementally load vector files not yet in the journal and return the full vectors table.

    Invalid lines are quarantined, and the counts in the files table cover every line. A file
    that Spark would ignore because of its name gets one row in the quarantine table.

    Executors list the folder and filter out loaded files, which are never reopened. New files
    are committed in batches of about ``parts_per_batch``, which limits the number of paths held
    by the driver. An interrupted run keeps its committed batches.
    """
    all_parts = list_vector_parts(journal.folder.spark, folder)
    new_parts = materialize(
        all_parts.join(journal.read(LOADED_FILES), "file_name", "anti")
    )
    num_batches = math.ceil(new_parts.count() / parts_per_batch)
    for i in range(num_batches):
        _load(
            new_parts.filter(pmod(xxhash64("file_name"), lit(num_batches)) == i),
            folder,
            journal,
        )
    return journal.read(VECTORS)


def _load(parts: DataFrame, folder: str, journal: Journal) -> None:
    with use_default_settings(parts.sparkSession, SMALL_FILE_SETTINGS):
        parsed = materialize(
            parsing.parse_files(scan_vector_parts(parts, folder), parts)
        )
    file_stats = parsed.groupBy("file_name").agg(
        count("vec").alias("loaded"),
        count_if(col("reason") == parsing.BLANK).alias("skipped"),
        count_if(parsing.is_rejected()).alias("quarantined"),
    )
    with journal.batch() as batch:
        run_concurrently(
            parts.sparkSession,
            lambda: batch.append(VECTORS, parsing.valid_vectors(parsed)),
            lambda: batch.append(QUARANTINE, parsing.rejected_lines(parsed)),
            lambda: batch.append(LOADED_FILES, file_stats),
        )


def export_store(store: DataFrame, journal: Journal) -> str:
    """Export the store as vector files in ``pool_id=<id>`` partitions and return the root path.

    Rows that the format cannot represent go to the ``refused`` table. Each export atomically
    replaces the previous one; see `get_latest_export_path` and `Journal.retire`.
    """
    status = when(~is_valid_vector(), "bad_vector").when(
        col("vec_id").rlike(r'\A\z|[,"\r\n]'), "bad_id"
    )
    flagged = store.withColumn("status", status)
    lines = flagged.filter(isnull("status")).withColumn(
        "raw_line", format_vector_line(col("vec_id"))
    )
    with journal.batch() as batch:
        run_concurrently(
            store.sparkSession,
            lambda: write_partitioned_lines(
                lines, (batch.folder / _EXPORT_DIR).path, "pool_id"
            ),
            lambda: batch.replace(REJECTED, flagged.filter(isnotnull("status"))),
        )
    for name in (_EXPORT_DIR, REJECTED.name):
        journal.retire(name)
    return get_latest_export_path(journal)


def get_latest_export_path(journal: Journal) -> str:
    """Return the path of the latest complete export."""
    (export_path,) = journal.paths(_EXPORT_DIR)
    return export_path


def read_export(journal: Journal) -> DataFrame:
    """Read every row of the latest export with its ``status`` and, if written, its ``raw_line``."""
    lines = scan_text_below(journal.folder.spark, get_latest_export_path(journal))
    pool_id = regexp_extract("_metadata.file_path", "/pool_id=([^/]+)/[^/]+$", 1)
    exported = lines.select(
        substring_index("value", ",", 1).alias("vec_id"),
        pool_id.cast("bigint").alias("pool_id"),
        lit("written").alias("status"),
        col("value").alias("raw_line"),
    )
    return exported.unionByName(journal.read(REJECTED), allowMissingColumns=True)


def restore_files(lines: DataFrame, folder: Folder) -> None:
    """Write ``raw_line`` values to a new folder of vector files, partitioned by ``file_name``."""
    write_partitioned_lines(lines, folder.path, "file_name")
