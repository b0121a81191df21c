"""Command-line interface: ``python -m evenkeel <command>``."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import evenkeel
from evenkeel.jobs.exchange import LOADED_FILES, ingest_folder
from evenkeel.jobs.full_run import run_all
from evenkeel.session import build_session
from evenkeel.sources.folders import Folder
from evenkeel.sources.journal import Journal

_ROWS_SHOWN = 25


def _run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    report = run_all(spark, options.main_file, options.small_files, options.output)
    return report.orderBy("job", "eps", "tau")


def _ingest_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    journal = Journal(Folder(spark, options.output))
    ingest_folder(options.folder, journal)
    return journal.read(LOADED_FILES)


def _plan_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = [options.data_dir]
    if "output" in inspect.signature(options.name).parameters:
        folders.append(options.tables)
    return Folder(spark, options.output).write(options.name(spark, *folders))


def _resolve_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(
            importlib.import_module(f"evenkeel.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no plan {name!r}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("evenkeel", description=evenkeel.__doc__)
    parser.add_argument("--master", help="the Spark master, if not the configured one")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run", help="run all file searches; repeat it to resume"
    )
    run_parser.add_argument(
        "main_file", help="the vector file that is searched as a whole"
    )
    run_parser.add_argument(
        "small_files", help="a folder of vector files, each searched on its own"
    )
    run_parser.add_argument(
        "output", help="the folder for each job's results and the report"
    )
    run_parser.set_defaults(command=_run_command)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load new vector files into a typed table"
    )
    ingest_parser.add_argument("folder", help="a folder of vector files")
    ingest_parser.add_argument(
        "output", help="the folder for the table and its quarantine"
    )
    ingest_parser.set_defaults(command=_ingest_command)

    plan_parser = subparsers.add_parser(
        "plan", help="run one ready-made query over a data folder"
    )
    plan_parser.add_argument(
        "name", type=_resolve_plan, help="for example pools.threshold_sweep"
    )
    plan_parser.add_argument("data_dir", help="the folder with the Parquet tables")
    plan_parser.add_argument("output", help="a new folder for the result")
    plan_parser.add_argument(
        "--tables", help="a folder for what else the plan writes, such as reports"
    )
    plan_parser.set_defaults(command=_plan_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    options.command(build_session(options.master), options).show(_ROWS_SHOWN)
