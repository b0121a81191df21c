"""Vector files: headerless UTF-8 text with one ``id,int;int;...`` line per vector.

Files are identified by their path relative to the input folder, such as ``march/loads.csv``. Part
files that Spark writes to a subfolder are treated as one file named after the subfolder, without
any ``file_name=`` prefix. A leading byte order mark is stripped from a file's first line.
"""

import math
import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    from_csv,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    try_url_decode,
    when,
)

from evenkeel.functions.columns import evaluate_once
from evenkeel.session import use_default_settings
from evenkeel.sources.folders import Folder
from evenkeel.sources.listing import arrow_can_open, list_files
from evenkeel.sources.tables import create_local_table
from evenkeel.sources.text_parts import read_parts, write_parts

# By default, Structured Streaming skips files more than a week older than the newest one.
KEEP_OLD_FILES_OPTIONS = {"maxFileAge": "36500d"}
# Spark's default open cost of 4 MB per file limits a task to 32 files. These settings allow up to
# 256 files or 32 MB per task. They must be in effect when the scan executes.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(128 << 10),
    "spark.sql.files.maxPartitionBytes": str(32 << 20),
}
# Pass only the first two fields to the CSV parser, so extra fields can never make it fail.
_CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+)?+[^,]*+'
_TWO_CSV_FIELDS_PATTERN = f"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?"
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$"
# Files up to this size are read whole by one task if their name rules out a compression codec.
_MAX_WHOLE_BYTES = 8 << 20
_PLAIN_TEXT_PATH_PATTERN = r"(\.txt|\.csv|(^|/)[^./]+)\z"
_BYTES_PER_TASK = 16 << 20
_FILES_PER_TASK = 1_000
# The remaining files are passed to Spark's reader as explicit paths, unless they exceed this count.
_MAX_EXPLICIT_PATHS = 1_000


def scan_vectors_csv(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read a file as CSV into ``id`` and ``payload``, keeping the original ``raw_line``."""
    return parse_csv_fields(scan_vectors_text(spark, path, partitions))


def parse_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Add the first two CSV fields of each ``raw_line`` as ``id`` and ``payload``.

    Enclosing quotes are removed, empty fields become null, extra fields are ignored and blank
    lines are skipped.
    """
    first_two_fields = regexp_extract("raw_line", _TWO_CSV_FIELDS_PATTERN, 0)
    fields = evaluate_once(
        from_csv(first_two_fields, "id string, payload string", {"escape": '"'})
    )
    non_blank_df = lines_df.filter(trim("raw_line") != "")
    return non_blank_df.withColumn("fields", fields).select(
        "fields.*", *lines_df.columns
    )


def scan_vectors_text(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read a file verbatim into ``raw_line``."""
    lines_df = spark.read.text(path).select(col("value").alias("raw_line"))
    return lines_df.repartition(partitions) if partitions else lines_df


def scan_vector_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder into ``file_name`` and ``raw_line``."""
    return _select_lines_with_file_name(
        scan_text_below(spark, folder), Folder(spark, folder)
    )


def list_vector_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `list_files` listing with the logical ``file_name`` of each file or part file.

    ``hidden`` flags files that Spark ignores, such as names starting with a dot or an underscore.
    """
    file_name = _extract_file_name(replace("path", lit("%"), lit("%25")))
    is_hidden = col("path").rlike(_HIDDEN_PATH_PATTERN).alias("hidden")
    return list_files(Folder(spark, folder)).select(
        file_name, is_hidden, "path", "bytes"
    )


def list_vector_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name`` and ``hidden`` for every file or part file, including empty ones."""
    return list_vector_parts(spark, folder).select("file_name", "hidden")


def scan_and_list_vector_folder(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `scan_vector_folder` and `list_vector_folder` results from one folder traversal.

    Tasks read small uncompressed files directly from the listing, so their paths are never
    collected to the driver.
    """
    root = Folder(spark, folder)
    # For streaming sink output, only Spark's reader knows which files are committed.
    if not arrow_can_open(root.uri()) or (root / "_spark_metadata").exists():
        return scan_vector_folder(spark, folder), list_vector_folder(spark, folder)
    parts_df = list_vector_parts(spark, folder)
    listing_df = parts_df.select("file_name", "hidden")
    readable_df = parts_df.filter("NOT hidden AND bytes > 0")
    is_small = (col("bytes") <= _MAX_WHOLE_BYTES) & col("path").rlike(
        _PLAIN_TEXT_PATH_PATTERN
    )
    num_small_files, small_file_bytes, num_other_files = readable_df.agg(
        count_if(is_small), F.sum(when(is_small, col("bytes"))), count_if(~is_small)
    ).first()
    if not num_small_files or num_other_files > _MAX_EXPLICIT_PATHS:
        return scan_vector_folder(spark, folder), listing_df
    num_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        max(small_file_bytes / _BYTES_PER_TASK, num_small_files / _FILES_PER_TASK)
        / num_cores
    )
    small_files_df = readable_df.filter(is_small).repartition(
        min(tasks_per_core * num_cores, num_small_files), "path"
    )
    lines_df = read_parts(small_files_df, "file_name", root.uri())
    if num_other_files:
        lines_df = lines_df.unionByName(
            scan_vector_parts(readable_df.filter(~is_small), folder)
        )
    return lines_df, listing_df


def scan_vector_parts(parts: DataFrame, folder: str) -> DataFrame:
    """Read a bounded list of part files like `scan_vector_folder`, without opening other files."""
    spark = parts.sparkSession
    root = Folder(parts.sparkSession, folder)
    readable_rows = parts.filter("NOT hidden AND bytes > 0").select("path").collect()
    if not readable_rows:
        return create_local_table(spark, [], "file_name string, raw_line string")
    # Escape glob metacharacters because Spark treats paths as glob patterns.
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", (root / path).path)
        for (path,) in readable_rows
    ]
    return _select_lines_with_file_name(scan_text_below(spark, paths), root)


def scan_text_below(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text from the given files, or recursively from all files in a folder."""
    with use_default_settings(spark, get_listing_settings(spark)):
        return spark.read.text(paths, recursiveFileLookup=True)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit parallel file listing to one task per core, not one per path."""
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)}


def stream_vector_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``raw_line`` from files arriving in a folder or its subfolders.

    A multi-part file must arrive in a single rename, and ``files_per_batch`` may still split it
    across micro-batches. Hidden files are treated as incomplete, and empty files produce no rows.
    """
    reader = spark.readStream.options(**KEEP_OLD_FILES_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_lines_with_file_name(
        reader.text(folder, recursiveFileLookup=True), Folder(spark, folder)
    )


def write_vector_file(lines_df: DataFrame, path: str) -> None:
    """Write ``raw_line`` as a new multi-part vector file. Nulls are written as empty lines."""
    lines_df.select("raw_line").write.text(path)


def write_partitioned_lines(
    lines_df: DataFrame, folder: str, partition_col: str
) -> None:
    """Write ``raw_line`` to a new folder, partitioned by ``partition_col``.

    Large partitions are split across tasks, each writing its own part file. Uses Arrow if it can
    open the folder and falls back to Spark's writer otherwise.
    """
    target = Folder(lines_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"there already is a folder {folder}")
    rebalanced_df = lines_df.select(partition_col, "raw_line").hint(
        "rebalance", partition_col
    )
    with target.draft() as staging_folder:
        if arrow_can_open(staging_folder.uri()):
            write_parts(
                rebalanced_df, partition_col, target.uri(), staging_folder.uri()
            )
        else:
            rebalanced_df.write.mode("append").partitionBy(partition_col).text(folder)


def _select_lines_with_file_name(text: DataFrame, folder: Folder) -> DataFrame:
    depth = len(re.findall("[^/]+", urlsplit(folder.uri()).path))
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return text.select(
        _extract_file_name(relative_path), col("value").alias("raw_line")
    )


def _extract_file_name(path: Column) -> Column:
    """Extract the logical file name from a percent-encoded path relative to the input folder."""
    subfolder = regexp_extract(path, r"^(.+)/part-\d+-[0-9a-f-]{36}[^/]*$", 1)
    # Spark also escapes partition directory names, so they need an extra decoding pass.
    subfolder_name = _unescape(
        regexp_replace(subfolder, "(^|/)file_name=([^/]+)$", "$1$2")
    )
    return _unescape(when(subfolder != "", subfolder_name).otherwise(path)).alias(
        "file_name"
    )


def _unescape(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
