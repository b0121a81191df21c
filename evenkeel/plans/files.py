"""Plans for reading, validating and searching vector files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from evenkeel.functions.vectors import format_vector
from evenkeel.jobs import file_search
from evenkeel.jobs.exchange import ingest_folder
from evenkeel.jobs.file_search import ParsedFiles
from evenkeel.jobs.full_run import run_all
from evenkeel.jobs.reconciliation import reconcile_csv_and_text
from evenkeel.operators import parsing, validation
from evenkeel.operators.search import TRIPLE_IDS
from evenkeel.operators.sketch_search import SEARCH_ABOVE, SEARCH_BELOW
from evenkeel.plans import inputs
from evenkeel.session import run_concurrently
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.tables import read_table
from evenkeel.sources.vector_files import scan_vectors_csv, scan_vectors_text


def csv_field_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main file as CSV and return each line's id and payload."""
    return scan_vectors_csv(spark, inputs.main_file(spark, data_dir)).drop("raw_line")


def text_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main file as raw text lines."""
    return scan_vectors_text(spark, inputs.main_file(spark, data_dir))


def csv_token_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the main file with its id and position, without validation."""
    return parsing.split_vectors(csv_field_scan(spark, data_dir))


def ingest_vector_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the small files into a typed table, quarantining invalid lines, and return the table."""
    journal = inputs.journal(spark, output)
    vectors = ingest_folder(inputs.small_files(spark, data_dir), journal)
    length = size("vec").alias("vec_length")
    return vectors.select("file_name", "id", length, format_vector().alias("elements"))


def rejected_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid lines in the small files with the rejection reason and offending token."""
    parsed = parsing.parse_lines(read_table(spark, data_dir, "batch_lines"))
    return parsing.rejected_lines(parsed).select(
        "line_id", "file_name", "reason", "pos", "token"
    )


def strict_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which small files a strict load would accept."""
    return validation.check_files(read_table(spark, data_dir, "batch_lines"))


def strict_file_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each small file on an all-or-nothing basis and search the accepted files."""
    input_folder = inputs.small_files(spark, data_dir)
    return file_search.strict_search(input_folder, resolve_output_folder(spark, output))


def csv_sql_triple_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search the main file, read as CSV, with SQL and return a count and preview per threshold."""
    parsed = ParsedFiles.from_csv(spark, inputs.main_file(spark, data_dir))
    return file_search.sql_search(parsed, resolve_output_folder(spark, output))


def text_triple_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search the main file, read as text, and list each threshold's matches in key order."""
    parsed = ParsedFiles.from_text(spark, inputs.main_file(spark, data_dir))
    matches = file_search.exact_search(
        parsed, resolve_output_folder(spark, output), per_tau=True
    )
    return matches.select("tau", "seq", "n", "triple_key", *TRIPLE_IDS, "var")


def reconcile_search_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile matches from CSV and text reads of the main file, tracing them to source lines."""
    return reconcile_csv_and_text(
        inputs.main_lines(spark, data_dir), resolve_output_folder(spark, output)
    )


def small_file_triple_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run an exact search on each small file and list its matches in key order."""
    folder = resolve_output_folder(spark, output)
    matches = file_search.exact_search(_parse_small_files(spark, data_dir), folder)
    return matches.select("file_name", "seq", *TRIPLE_IDS, "var", "tau")


def sketch_search_below(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each small file's triples with low sketch-estimated variance, at two accuracies."""
    folder = resolve_output_folder(spark, output)
    matches = file_search.sketch_search(
        _parse_small_files(spark, data_dir), folder, SEARCH_BELOW
    )
    return matches.drop("tau")


def sketch_search_above(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each small file's triples with high sketch-estimated variance, at four accuracies."""
    folder = resolve_output_folder(spark, output)
    return file_search.sketch_search(
        _parse_small_files(spark, data_dir), folder, SEARCH_ABOVE
    )


def sketch_search_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each small file's matches for every direction, accuracy and threshold."""
    folder = resolve_output_folder(spark, output)
    grid = [SEARCH_BELOW, SEARCH_ABOVE]
    return file_search.sketch_grid(
        _parse_small_files(spark, data_dir), folder, grid
    ).drop("delta")


def full_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all five file searches and report their match counts."""
    main_file, small_files = run_concurrently(
        spark,
        lambda: inputs.main_file(spark, data_dir),
        lambda: inputs.small_files(spark, data_dir),
    )
    return run_all(
        spark, main_file, small_files, resolve_output_folder(spark, output).path
    )


def _parse_small_files(spark: SparkSession, data_dir: str) -> ParsedFiles:
    return ParsedFiles.from_folder(spark, inputs.small_files(spark, data_dir))
