"""A resumable run of all five search jobs over a main file and a folder of small files."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.jobs.file_search import (
    ParsedFiles,
    exact_search,
    sketch_search,
    sql_search,
)
from evenkeel.operators.reports import sum_partial_counts
from evenkeel.operators.sketch_search import SEARCH_ABOVE, SEARCH_BELOW, SketchSearch
from evenkeel.session import run_concurrently
from evenkeel.sources.folders import Folder
from evenkeel.thresholds import FLAT_THRESHOLDS

REPORT = "report"


class _Job(NamedTuple):
    name: str
    run: Callable[[ParsedFiles, Folder], DataFrame]
    cells: list[tuple[float, int]]


def _make_exact_job(
    name: str, search_fn: Callable[[ParsedFiles, Folder], DataFrame]
) -> _Job:
    return _Job(
        name, search_fn, [(0.0, threshold.tau) for threshold in FLAT_THRESHOLDS]
    )


def _make_sketch_job(name: str, search: SketchSearch) -> _Job:
    param_grid = [(s.eps, t.tau) for s in search.shapes for t in search.thresholds]
    return _Job(name, partial(sketch_search, search=search), param_grid)


_CSV_JOBS = [_make_exact_job("sql", sql_search)]
_TEXT_JOBS = [_make_exact_job("text", partial(exact_search, per_tau=True))]
_FOLDER_JOBS = [
    _make_exact_job("small", exact_search),
    _make_sketch_job("below", SEARCH_BELOW),
    _make_sketch_job("above", SEARCH_ABOVE),
]
_JOBS = _CSV_JOBS + _TEXT_JOBS + _FOLDER_JOBS


def run_all(
    spark: SparkSession, main_file: str, small_files: str, output: str
) -> DataFrame:
    """Run all searches and return a report of match counts ``n`` per ``job``, ``eps`` and ``tau``.

    Each job publishes its own subfolder of ``output`` on completion, and reruns skip jobs that
    have already published. The report is written last. Exact searches report an ``eps`` of 0.
    """
    folder = Folder(spark, output)
    job_groups = [
        (_CSV_JOBS, partial(ParsedFiles.from_csv, spark, main_file)),
        (_TEXT_JOBS, partial(ParsedFiles.from_text, spark, main_file)),
        (_FOLDER_JOBS, partial(ParsedFiles.from_folder, spark, small_files)),
    ]
    run_concurrently(
        spark, *(partial(_run_pending, jobs, read, folder) for jobs, read in job_groups)
    )
    if not (folder / REPORT).exists():
        with folder.publish(REPORT) as staging_dir:
            (staging_dir / "counts").write(_build_report(folder))
    return (folder / REPORT / "counts").read()


def _run_pending(
    jobs: list[_Job], read: Callable[[], ParsedFiles], output: Folder
) -> None:
    """Run pending jobs concurrently, reading their shared input once and only if needed."""

    def run_and_publish(job: _Job, files: ParsedFiles) -> None:
        with output.publish(job.name) as staging_dir:
            job.run(files, staging_dir)

    if pending := [job for job in jobs if not (output / job.name).exists()]:
        files = read()
        run_concurrently(
            output.spark, *(partial(run_and_publish, job, files) for job in pending)
        )


def _build_report(output: Folder) -> DataFrame:
    reader = output.spark.read.schema("eps double, tau int, n bigint")
    job_counts = [
        reader.parquet((output / job.name / "counts").path).withColumn(
            "job", lit(job.name)
        )
        for job in _JOBS
    ]
    counts = reduce(DataFrame.unionByName, job_counts).fillna(0.0, ["eps"])
    param_grid = [
        {"job": job.name, "eps": eps, "tau": tau}
        for job in _JOBS
        for eps, tau in job.cells
    ]
    return sum_partial_counts(counts, counts.select(), param_grid, ["n"])
