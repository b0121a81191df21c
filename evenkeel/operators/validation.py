"""Data quality checks to run on vector files and tables before a search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    when,
)

from evenkeel.functions.vectors import (
    fingerprint,
    is_valid_vector,
    variance,
    vector_total,
)
from evenkeel.operators.parsing import BLANK, is_rejected, parse_lines, valid_vectors


class RejectedFileError(ValueError):
    """Raised when a strict load finds a file with an invalid line or vectors of unequal length."""


def check_files(lines: DataFrame) -> DataFrame:
    """Count each file's valid, blank and bad lines, and flag whether it is ``accepted``.

    ``lines`` has ``file_name``, ``line_id`` and ``raw_line``. A file is accepted if it has no bad
    lines and all its vectors have the same length.
    """
    reason = col("reason")
    length = array_size("vec")
    file_stats = (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            count_if(reason.isNull()).alias("valid_lines"),
            count_if(reason == BLANK).alias("blank_lines"),
            count_if(reason != BLANK).alias("bad_lines"),
            F.min(when(reason != BLANK, col("line_id"))).alias("first_bad_line"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
    )
    return file_stats.withColumn(
        "accepted", expr("bad_lines = 0 AND min_length <=> max_length")
    )


def classify_files(parsed: DataFrame) -> DataFrame:
    """Return each file's strict-load ``status``, ``vectors`` count and error message, ``fault``.

    The status is ``bad_line``, ``ragged`` or ``loaded``. Rejected files report zero vectors.
    """
    length = array_size("vec")
    bad_count = count_if(is_rejected())
    min_length = F.min(length)
    max_length = F.max(length)
    example = F.min(when(is_rejected(), concat_ws(" in ", "reason", "id")))
    status = (
        when(bad_count > 0, "bad_line")
        .when(min_length < max_length, "ragged")
        .otherwise("loaded")
    )
    error = when(
        bad_count > 0, format_string("%d invalid, such as %s", bad_count, example)
    ).when(
        min_length < max_length,
        format_string("lengths from %d to %d", min_length, max_length),
    )
    vector_count = when(status == "loaded", count("vec")).otherwise(0)
    aggs = status.alias("status"), vector_count.alias("vectors"), error.alias("fault")
    return parsed.groupBy("file_name").agg(*aggs)


def strict_load(lines: DataFrame) -> DataFrame:
    """Return the vectors of all files. Raises `RejectedFileError` if `check_files` rejects any."""
    rejected = check_files(lines).filter(~col("accepted")).orderBy("file_name").first()
    if rejected is None:
        return valid_vectors(parse_lines(lines))
    if rejected.bad_lines:
        error = f"{rejected.bad_lines} invalid line(s), starting at line {rejected.first_bad_line}"
    else:
        error = f"vectors of unequal length, from {rejected.min_length} to {rejected.max_length}"
    raise RejectedFileError(f"{rejected.file_name} has {error}")


def duplicate_ids(vectors: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of ``copies`` and distinct ``variants``."""
    variants = vectors.groupBy("id", fingerprint()).agg(
        count("*").alias("copies"),
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
    )
    id_stats = variants.groupBy("id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    )
    return id_stats.filter(col("copies") > 1)


def vector_dimension(vectors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Profile each group's length and element ranges, flagging unequal lengths as ``ragged``."""
    group_stats = (
        vectors.withColumn("vec", when(is_valid_vector(), col("vec")))
        .groupBy(*keys)
        .agg(
            count("*").alias("vectors"),
            count("vec").alias("usable"),
            F.min(array_size("vec")).alias("min_length"),
            F.max(array_size("vec")).alias("max_length"),
            F.min(array_min("vec")).alias("min_element"),
            F.max(array_max("vec")).alias("max_element"),
        )
    )
    return group_stats.withColumn("ragged", expr("NOT min_length <=> max_length"))


def vector_variance(vectors: DataFrame) -> DataFrame:
    """Replace ``vec`` with its ``vec_length``, ``total`` and population variance ``var``."""
    stats = {
        "vec_length": array_size("vec"),
        "total": vector_total(),
        "var": variance(),
    }
    return vectors.withColumns(stats).drop("vec")
