"""Search jobs for vector files. Each writes to a new output folder, one table per subfolder.

Invalid lines never fail a job. Each job reports either those lines or the files containing them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, monotonically_increasing_id

from evenkeel.operators import parsing, reports
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup
from evenkeel.operators.search import TRIPLE_IDS, triple_search
from evenkeel.operators.sketch_search import (
    SketchSearch,
    approx_search,
    approx_search_grid,
)
from evenkeel.operators.sketches import sketch_sparsity
from evenkeel.operators.sql_search import triple_search_sql
from evenkeel.operators.validation import classify_files
from evenkeel.session import use_default_settings, run_concurrently
from evenkeel.sources import vector_files
from evenkeel.sources.folders import Folder, materialize
from evenkeel.thresholds import (
    FLAT_THRESHOLDS,
    FLAT_TAU,
    Threshold,
    at_most,
    get_loosest_threshold,
)

PREVIEW_ROWS = 10


@dataclass
class ParsedFiles:
    """Parsed and materialized lines from one file, or from several identified by ``keys``."""

    lines: DataFrame
    keys: list[str]

    @classmethod
    def of(cls, parsed: DataFrame, keys: Sequence[str] = ()) -> Self:
        """Materialize parsed lines with a unique ``line`` id that distinguishes duplicates."""
        return cls(
            materialize(parsed.withColumn("line", monotonically_increasing_id())),
            [*keys],
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, path: str) -> Self:
        """Read one file as CSV."""
        return cls.of(parsing.parse_fields(vector_files.scan_vectors_csv(spark, path)))

    @classmethod
    def from_text(cls, spark: SparkSession, path: str) -> Self:
        """Read one file as text."""
        return cls.of(parsing.parse_lines(vector_files.scan_vectors_text(spark, path)))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read all files in a folder as text, keyed by name so each is searched independently."""
        with use_default_settings(spark, vector_files.SMALL_FILE_SETTINGS):
            lines, listing = vector_files.scan_and_list_vector_folder(spark, folder)
            return cls.of(parsing.parse_files(lines, listing), ["file_name"])

    @cached_property
    def cohorts(self) -> Cohorts:
        """The valid vectors, grouped into cohorts."""
        return Cohorts(parsing.valid_vectors(self.lines), self.keys)

    @property
    def names(self) -> DataFrame:
        """The keys of all files, including those with no valid lines."""
        return self.lines.select(self.keys)

    @property
    def rejected(self) -> DataFrame:
        """The invalid lines and their rejection reasons."""
        return parsing.rejected_lines(self.lines).drop("line")


def sql_search(
    file: ParsedFiles,
    output: Folder,
    thresholds: Sequence[Threshold] = FLAT_THRESHOLDS,
    view: str = "triples",
) -> DataFrame:
    """Search one file with Spark SQL and write ``matches``, ``counts`` and ``preview``.

    Registers the matches as the view ``view`` and the vectors as ``<view>_vectors``. Returns the
    preview: a few matches per ``tau`` with the total ``n``, or a placeholder row if there are none.
    """
    if get_loosest_threshold(thresholds).mode != "at_most":
        raise ValueError("the SQL search takes inclusive upper bounds")
    spark = output.spark
    vectors_view = f"{view}_vectors"
    parsing.valid_vectors(file.lines).createOrReplaceTempView(vectors_view)
    matches, _ = run_concurrently(
        spark,
        lambda: triple_search_sql(
            spark, vectors_view, view, get_loosest_threshold(thresholds).tau
        ),
        lambda: (output / "rejected").write(file.rejected),
    )
    counts, _ = run_concurrently(
        spark,
        lambda: (output / "counts").write(
            reports.match_counts(matches, file.names, thresholds)
        ),
        lambda: (output / "matches").write(matches),
    )
    matches_by_tau = reports.explode_thresholds(matches, thresholds)
    preview_rows = reports.preview_matches(matches_by_tau, ["tau"], PREVIEW_ROWS)
    preview = counts.join(preview_rows, "tau", "left").fillna(1, ["slot"])
    return (output / "preview").write(
        preview.select("tau", "slot", "n", *TRIPLE_IDS, "var")
    )


def exact_search(
    files: ParsedFiles,
    output: Folder,
    thresholds: Sequence[Threshold] = FLAT_THRESHOLDS,
    per_tau: bool = False,
) -> DataFrame:
    """Run an exact search on each file, write ``counts`` and ``matches``, and return the matches.

    Matches are numbered by ``seq`` and written in key order. Each appears once, with the tightest
    ``tau`` it satisfies. With ``per_tau``, it appears once for every ``tau`` it satisfies, along
    with the match count ``n`` for that file and ``tau``.
    """
    matches, _ = run_concurrently(
        output.spark,
        lambda: materialize(
            triple_search(files.cohorts, get_loosest_threshold(thresholds))
        ),
        lambda: (output / "rejected").write(files.rejected),
    )
    if per_tau:
        group_keys = [*files.keys, "tau"]
        matches_with_tau = reports.explode_thresholds(matches, thresholds)
    else:
        group_keys = files.keys
        matches_with_tau = matches.withColumn("tau", reports.tightest_tau(thresholds))
    counts, ranked = run_concurrently(
        output.spark,
        lambda: (output / "counts").write(
            reports.match_counts(matches, files.names, thresholds)
        ),
        lambda: reports.sorted_matches(matches_with_tau, group_keys),
    )
    if per_tau:
        ranked = Lookup(counts, group_keys, stored=True).join(ranked)
    return (output / "matches").write(ranked.orderBy(*group_keys, "seq"))


def strict_search(folder: str, output: Folder, tau: float = FLAT_TAU) -> DataFrame:
    """Load and search the files that pass validation, rejecting invalid files in full.

    Writes the loaded ``vectors`` and the ``refused`` files with their ``fault``. Returns one row
    per match, or per file without matches, with the file's ``status`` and number of ``vectors``.
    """
    lines, listing = vector_files.scan_and_list_vector_folder(output.spark, folder)
    with use_default_settings(output.spark, vector_files.SMALL_FILE_SETTINGS):
        files = materialize(classify_files(parsing.parse_files(lines, listing)))
        rejected = (output / "refused").write(
            files.filter("status != 'loaded'").drop("vectors")
        )
        filtered_lines = Lookup(
            rejected.select("file_name"), ["file_name"], stored=True
        ).join(lines, "anti")
        # Materialize so that the optimizer cannot parse lines before rejected files are excluded.
        accepted = materialize(
            filtered_lines.withColumn("line", monotonically_increasing_id())
        )
    vectors = (output / "vectors").write(parsing.parse_vectors(accepted))
    matches = materialize(triple_search(Cohorts(vectors, ["file_name"]), at_most(tau)))
    files = files.drop("fault")
    unmatched = files.join(matches.select("file_name").distinct(), "file_name", "anti")
    matched = Lookup(files, ["file_name"], stored=True).join(matches)
    return unmatched.unionByName(matched, allowMissingColumns=True)


def sketch_search(
    files: ParsedFiles, output: Folder, search: SketchSearch
) -> DataFrame:
    """Run a sketch search on each file and return matches with the tightest ``tau`` they satisfy.

    Writes ``matches``, their ``counts`` and a ``preview`` for each file, ``eps`` and ``tau``, and a
    ``summary`` per file and ``eps`` with the candidate count, match count and sketch sparsity.
    """
    shapes, thresholds = search
    results = approx_search(files.cohorts, get_loosest_threshold(thresholds), shapes)
    results = results.withColumn("tau", reports.tightest_tau(thresholds, "est"))
    matches, sparsity, _ = run_concurrently(
        output.spark,
        lambda: (output / "matches").write(results),
        lambda: sketch_sparsity(files.cohorts, shapes),
        lambda: (output / "rejected").write(files.rejected),
    )
    # Matches with the same tightest tau satisfy the same thresholds, so one estimate is enough.
    group_keys = [*files.keys, "eps", "tau"]
    partial_counts = materialize(
        matches.groupBy(*group_keys, "x_id").agg(
            count("*").alias("n"), F.min("est").alias("est")
        )
    )
    param_grid = [{"eps": s.eps, "tau": t.tau} for s in shapes for t in thresholds]

    def write_counts_and_summary() -> None:
        counts_by_tau = reports.explode_thresholds(partial_counts, thresholds, "est")
        counts = reports.sum_partial_counts(
            counts_by_tau, files.names, param_grid, ["n"]
        )
        loosest_counts = (
            (output / "counts")
            .write(counts)
            .filter(col("tau") == get_loosest_threshold(thresholds).tau)
        )
        (output / "summary").write(
            _build_sketch_summary(files, loosest_counts, sparsity)
        )

    def write_preview() -> None:
        candidates = reports.prune_preview_candidates(
            matches, partial_counts, group_keys, PREVIEW_ROWS
        )
        matches_by_tau = reports.explode_thresholds(candidates, thresholds, "est")
        preview_rows = reports.preview_matches(
            matches_by_tau, group_keys, PREVIEW_ROWS, "est"
        )
        text = format_string("%s,%s,%s: %.2f", *TRIPLE_IDS, "est")
        (output / "preview").write(preview_rows.withColumn("text", text))

    run_concurrently(output.spark, write_counts_and_summary, write_preview)
    return matches


def _build_sketch_summary(
    files: ParsedFiles, counts: DataFrame, sparsity: DataFrame
) -> DataFrame:
    summary = counts.select(*files.keys, "eps", col("n").alias("matches"))
    joined = summary.join(sparsity.hint("merge"), [*files.keys, "eps"], "left")
    return joined.fillna(0, ["candidates"])


def sketch_grid(
    files: ParsedFiles, output: Folder, grid: Sequence[SketchSearch]
) -> DataFrame:
    """Write and return match ``counts`` for each file and parameter combination in the grid."""
    counts, _ = run_concurrently(
        output.spark,
        lambda: (output / "counts").write(
            approx_search_grid(files.cohorts, grid, files.names)
        ),
        lambda: (output / "rejected").write(files.rejected),
    )
    return counts
