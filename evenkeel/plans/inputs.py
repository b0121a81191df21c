"""Load the tables in a data directory as inputs for operators and jobs."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.jobs.exchange import restore_files
from evenkeel.operators.cohorts import Cohorts, pool_cohorts
from evenkeel.operators.parsing import parse_lines, valid_vectors
from evenkeel.sources.folders import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from evenkeel.sources.journal import Journal
from evenkeel.sources.tables import read_table
from evenkeel.sources.vector_files import write_vector_file


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed vector store."""
    return read_table(spark, data_dir, "pool_vectors")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the triple requests submitted by planners."""
    return read_table(spark, data_dir, "triple_requests")


def pools(spark: SparkSession, data_dir: str) -> Cohorts:
    """Load the stored vectors as cohorts grouped by pool."""
    return pool_cohorts(store(spark, data_dir))


def main_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main file's lines, with line numbers in the ``line`` column."""
    return read_table(spark, data_dir, "main_lines").withColumnRenamed(
        "line_no", "line"
    )


def read_main_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the main file and return ``line``, ``id`` and ``vec`` for each valid line."""
    return valid_vectors(parse_lines(main_lines(spark, data_dir)))


def load_main_cohorts(spark: SparkSession, data_dir: str) -> Cohorts:
    """Load the main file's vectors as cohorts, materialized to avoid reparsing on each scan."""
    return Cohorts(materialize(read_main_vectors(spark, data_dir)))


def main_file(spark: SparkSession, data_dir: str) -> str:
    """Restore the main file from the ``main_lines`` table and return its path."""
    path = create_scratch_folder(spark, "main-file").path
    write_vector_file(read_table(spark, data_dir, "main_lines"), path)
    return path


def small_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the small files from the ``batch_lines`` table and return their folder path."""
    folder = create_scratch_folder(spark, "small-files")
    restore_files(read_table(spark, data_dir, "batch_lines"), folder)
    return folder.path


def journal(spark: SparkSession, output_dir: str | None) -> Journal:
    """Return the journal for a plan's output folder."""
    return Journal(resolve_output_folder(spark, output_dir))
