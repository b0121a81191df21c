"""Reconcile the results of parsing one vector file as CSV and as text."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, sort_array, when

from evenkeel.functions.columns import records
from evenkeel.functions.vectors import fingerprint
from evenkeel.operators import parsing, reports
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.search import flat_triples
from evenkeel.session import run_concurrently
from evenkeel.sources.folders import Folder, materialize
from evenkeel.sources.vector_files import parse_csv_fields
from evenkeel.thresholds import FLAT_THRESHOLDS, Threshold, get_loosest_threshold


def reconcile_csv_and_text(
    lines: DataFrame, output: Folder, thresholds: Sequence[Threshold] = FLAT_THRESHOLDS
) -> DataFrame:
    """Return each triple of lines (``line``, ``raw_line``) that matches under either parser.

    The ``outcome`` column is ``csv_only``, ``text_only``, ``renamed`` (an id differs) or ``agree``.
    Also writes the line-level ``differences`` between the parsers and their match ``counts``.
    """
    if get_loosest_threshold(thresholds).mode != "at_most":
        raise ValueError("readings are reconciled under inclusive upper bounds")
    parsed_dfs = parsing.parse_fields(parse_csv_fields(lines)), parsing.parse_lines(
        lines
    )
    (csv_lines, csv_matches), (text_lines, text_matches) = run_concurrently(
        output.spark,
        *(
            partial(_search_parsed_lines, parsed, get_loosest_threshold(thresholds).tau)
            for parsed in parsed_dfs
        ),
    )
    counts = (
        reports.match_counts(matches, matches.select(), thresholds).withColumn(
            "reading", lit(parser)
        )
        for parser, matches in (("csv", csv_matches), ("text", text_matches))
    )
    differences = _join_and_compare(csv_lines, text_lines, "line", "elements").filter(
        "outcome != 'agree'"
    )
    run_concurrently(
        output.spark,
        lambda: (output / "counts").write(reduce(DataFrame.unionByName, counts)),
        lambda: (output / "differences").write(
            differences.drop("csv_elements", "text_elements")
        ),
    )
    line_cols = [
        col("lines")[i].alias(f"{prefix}_line") for i, prefix in enumerate("abc")
    ]
    return _join_and_compare(csv_matches, text_matches, "lines").select(
        *line_cols, "outcome", "csv_var", "text_var"
    )


def _search_parsed_lines(parsed: DataFrame, tau: float) -> tuple[DataFrame, DataFrame]:
    """Return one parser's valid lines and its matches, with ``lines`` and ids sorted by line."""
    vectors = materialize(parsing.valid_vectors(parsed))
    members = records({"line": col(f"{n}_line"), "id": col(f"{n}_id")} for n in "xyz")
    members = sort_array(members)
    triples = flat_triples(Cohorts(vectors), tau, ("line", "id"))
    matches = triples.select(
        members["line"].alias("lines"), members["id"].alias("id"), "var"
    )
    return vectors.select("line", "id", fingerprint().alias("elements")), materialize(
        matches
    )


def _join_and_compare(
    csv_df: DataFrame, text_df: DataFrame, join_key: str, *compare_cols: str
) -> DataFrame:
    """Full outer join both sides, recording in ``outcome`` how their ``id`` or values differ."""
    csv_df, text_df = (
        df.withColumnsRenamed(
            {column: f"{prefix}_{column}" for column in df.drop(join_key).columns}
        )
        for prefix, df in (("csv", csv_df), ("text", text_df))
    )
    outcome = (
        when(isnull("text_id"), "csv_only")
        .when(isnull("csv_id"), "text_only")
        .when(col("csv_id") != col("text_id"), "renamed")
    )
    for column in compare_cols:
        outcome = outcome.when(col(f"csv_{column}") != col(f"text_{column}"), "changed")
    return csv_df.join(text_df, join_key, "full").withColumn(
        "outcome", outcome.otherwise("agree")
    )
