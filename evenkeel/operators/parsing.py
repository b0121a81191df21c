"""Parse the lines of a vector file into typed vectors.

A valid line has the form ``id,int;int;...`` with one or more 32-bit integers. Spaces around an
integer, trailing semicolons and extra comma-separated fields are ignored.

Parsing is permissive: it keeps every line and never fails. Valid lines get an ``id`` and ``vec``.
All others get a ``reason``, plus the ``pos`` and text of the first invalid ``token``, if any.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    raise_error,
    split_part,
    substring_index,
    trim,
    when,
)

from evenkeel.functions.columns import evaluate_once
from evenkeel.functions.vectors import has_null_sql

BLANK = "blank"
# Reason codes for rows that represent a whole file rather than a single line.
LISTED, HIDDEN = "listed", "hidden_file"
_ERROR_COLUMNS = ("raw_line", "reason", "pos", "token")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as plain text with no quote handling. Ids stay verbatim, even if empty."""
    line = col("raw_line")
    fields = lines.withColumns(
        {
            "id": substring_index(line, ",", 1),
            "payload": split_part(line, lit(","), lit(2)),
        }
    )
    return _parse_payloads(fields, when(line.isNull() | (trim(line) == ""), BLANK))


def parse_fields(fields: DataFrame) -> DataFrame:
    """Parse the ``id`` and ``payload`` of a CSV scan. A line without an id is rejected."""
    return _parse_payloads(
        fields, when(col("id").isNull() | (col("id") == ""), "no_id")
    )


def parse_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Parse a folder's lines and append one row per file in its listing.

    This keeps empty files in the output and rejects hidden files at the file level.
    """
    reason = when(col("hidden"), HIDDEN).otherwise(LISTED).alias("reason")
    file_rows = listing.select("file_name", reason)
    return parse_lines(lines).unionByName(file_rows, allowMissingColumns=True)


def is_rejected() -> Column:
    """Return a predicate that matches parsed rows with an error."""
    return ~col("reason").isin(BLANK, LISTED)


def valid_vectors(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the error columns."""
    return parsed.filter(col("reason").isNull()).drop(*_ERROR_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid, non-blank lines with their raw text and error details."""
    return parsed.filter(is_rejected()).drop("id", "vec")


def parse_vectors(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` strictly: skip blank lines and fail the job on any other invalid line."""
    error = raise_error(format_string("invalid line of id '%s': %s", "id", "reason"))
    is_valid = when(col("reason").isNull(), True).when(col("reason") == BLANK, False)
    return parse_lines(lines).filter(is_valid.otherwise(error)).drop(*_ERROR_COLUMNS)


def split_vectors(fields: DataFrame) -> DataFrame:
    """Explode a CSV scan's payloads into rows of ``id``, ``pos`` and unvalidated ``token``."""
    return fields.selectExpr(
        "id", f"posexplode({_split_payload_sql('payload')}) AS (pos, token)"
    )


def _trim_payload_sql(payload: str) -> str:
    return f"nullif(trim(TRAILING ';' FROM {payload}), '')"


def _split_payload_sql(payload: str) -> str:
    return f"split({_trim_payload_sql(payload)}, ';')"


def _parse_plain_integers(payload: str) -> Column:
    """Parse a payload of plain 32-bit integers into an array, or return null for any other payload.

    The JSON parser is several times faster here than a split, which allocates a string per token.
    """
    json_array = expr(
        f"concat('[', replace({_trim_payload_sql(payload)}, ';', ','), ']')"
    )
    return when(
        col(payload).rlike(r"\A[0-9;-]++\z"), from_json(json_array, "array<int>")
    )


def _parse_payloads(fields: DataFrame, line_reason: Column) -> DataFrame:
    # Replace control characters first, since the cast would silently trim them like spaces.
    sanitized_sql = r"regexp_replace(payload, r'\p{Cntrl}', '?')"
    cast_tokens = expr(f"try_cast({_split_payload_sql(sanitized_sql)} AS array<int>)")
    elements = coalesce(_parse_plain_integers("payload"), cast_tokens)
    first_invalid_pos = expr(
        f"CASE WHEN {has_null_sql('elements')} "
        "THEN int(array_position(transform(elements, e -> e IS NULL), true)) - 1 END"
    )
    reason = (
        line_reason.when(isnull("elements"), "no_payload")
        .when(col("token").rlike(r"\A *[+-]?[0-9]+ *\z"), "out_of_range")
        .when(isnotnull("token"), "bad_token")
    )
    output_cols = {
        "vec": expr("if(reason IS NULL, elements, NULL)"),
        "raw_line": expr("if(reason IS NULL, NULL, raw_line)"),
    }
    return (
        fields.withColumn("elements", evaluate_once(elements))
        .withColumn("pos", evaluate_once(first_invalid_pos))
        .withColumn(
            "token",
            expr(f"if(pos IS NULL, NULL, get({_split_payload_sql('payload')}, pos))"),
        )
        .withColumn("reason", reason)
        .withColumns(output_cols)
        .drop("payload", "elements")
    )
