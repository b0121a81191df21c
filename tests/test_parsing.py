"""Tests for reading, parsing and validating vector files."""

import csv
import io
import itertools

import pytest
from pyspark.errors import PySparkException

from evenkeel.operators import parsing, validation
from evenkeel.sources import vector_files
from tests.compare import assert_rows
from tests.samples import INT_MAX, INT_MIN, line, table

# Synthetic lines, most deliberately malformed, mapped to the expected (vec, reason, pos, token).
CASES = {
    "a,1;2": ([1, 2], None, None, None),
    "a,1;2;;": ([1, 2], None, None, None),
    "a,1;2,junk": ([1, 2], None, None, None),
    ", +01 ;-0": ([1, 0], None, None, None),
    f"a,{INT_MAX};{INT_MIN}": ([INT_MAX, INT_MIN], None, None, None),
    None: (None, "blank", None, None),
    "  ": (None, "blank", None, None),
    "a": (None, "no_payload", None, None),
    "a,;;,1": (None, "no_payload", None, None),
    "a,1;;2": (None, "bad_token", 1, ""),
    "a,1.0": (None, "bad_token", 0, "1.0"),
    "a,1;\t2": (None, "bad_token", 1, "\t2"),
    "a,1;２": (None, "bad_token", 1, "２"),
    'a,"1;2"': (None, "bad_token", 0, '"1'),
    "a,1; 2147483648;x": (None, "out_of_range", 1, " 2147483648"),
}


def test_parse_lines_returns_vector_or_first_error(spark):
    lines_df = table(
        spark, [(text, text) for text in CASES], "text string, raw_line string"
    )
    parsed_df = parsing.parse_lines(lines_df).select(
        "text", "vec", "reason", "pos", "token"
    )
    assert {text: tuple(rest) for text, *rest in parsed_df.collect()} == CASES


def test_leading_space_in_payload_does_not_affect_parsing(spark):
    # Synthetic tokens, most deliberately malformed.
    tokens = ["", "-", "0", "-0", "007", "-12", "1-2", "--1", "9" * 1_100]
    tokens += map(str, (INT_MAX, INT_MIN, INT_MAX + 1, INT_MIN - 1))
    payloads = [
        ";".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product(tokens, repeat=n)
    ]
    payloads_df = table(
        spark, [(text,) for text in payloads if text.strip(";")], "text string"
    )
    unpadded_df, padded_df = (
        parsing.parse_lines(
            payloads_df.selectExpr("text", f"'a,{pad}' || text AS raw_line")
        )
        for pad in ("", " ")
    )
    columns = ["text", "vec", "reason", "pos"]
    assert_rows(unpadded_df.select(columns), padded_df.select(columns).collect())


def test_long_line_is_not_truncated(spark):
    vector = list(range(200_000))
    lines_df = table(spark, [(line("long", vector),)], "raw_line string")
    assert parsing.parse_vectors(lines_df).first().vec == vector


def test_strict_parsing_skips_blank_lines_and_raises_on_invalid_lines(spark):
    valid = [("a,1;2",), ("",)]
    assert_rows(
        parsing.parse_vectors(table(spark, valid, "raw_line string")), [("a", [1, 2])]
    )
    with pytest.raises(PySparkException, match="invalid line of id 'b': bad_token"):
        parsing.parse_vectors(
            table(spark, [*valid, ("b,x",)], "raw_line string")
        ).collect()


def test_csv_and_text_differ_in_quotes_and_empty_ids(spark, tmp_path):
    path = tmp_path / "vectors.csv"
    path.write_text('"a,1","1;2"\n,3;4\n\n"b",5\n')
    csv_df = parsing.parse_fields(
        vector_files.scan_vectors_csv(spark, str(path), partitions=3)
    )
    text_df = parsing.parse_lines(
        vector_files.scan_vectors_text(spark, str(path), partitions=3)
    )
    assert_rows(parsing.valid_vectors(csv_df), [("a,1", [1, 2]), ("b", [5])])
    assert_rows(
        parsing.rejected_lines(csv_df).select("raw_line", "reason"), [(",3;4", "no_id")]
    )
    assert_rows(parsing.valid_vectors(text_df), [("", [3, 4]), ('"b"', [5])])


def test_csv_scan_tolerates_malformed_and_oversized_lines(spark, tmp_path):
    # Synthetic edge cases for a CSV parser.
    wide_line = "wide,1" + ",0" * 1_100_000
    lines = [wide_line, '"open,2', 'in"side,3', '"two""",4', "back\\,5", " pad ,6"]
    path = tmp_path / "vectors.csv"
    path.write_text("\n".join(lines))
    parsed_df = parsing.parse_fields(vector_files.scan_vectors_csv(spark, str(path)))
    expected = {"wide": [1], 'in"side': [3], 'two"': [4], "back\\": [5], " pad ": [6]}
    assert_rows(parsing.valid_vectors(parsed_df), expected.items())
    assert parsing.rejected_lines(parsed_df).count() == 1


def test_quoted_fields_with_many_commas_are_not_truncated(spark, tmp_path):
    ids = ["," * 21_000, 'a",' * 300_000]
    with (tmp_path / "vectors.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [*([vec_id, "1;2", *"xyz"] for vec_id in ids), ["last", ids[0]]]
        )
    fields_df = vector_files.scan_vectors_csv(spark, str(tmp_path)).select(
        "id", "payload"
    )
    assert_rows(fields_df, [*((vec_id, "1;2") for vec_id in ids), ("last", ids[0])])


def test_csv_fields_round_trip(spark):
    values = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product('a,"', repeat=n)
    ]
    rows = list(itertools.product(values, values, ['x",']))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    df = table(spark, list(zip(buffer.getvalue().splitlines())), "raw_line string")
    assert_rows(
        vector_files.parse_csv_fields(df).drop("raw_line"), [row[:2] for row in rows]
    )


def test_rejected_csv_lines_are_reported_verbatim(spark, tmp_path):
    lines = ["nocomma", '"q","1;x",extra']
    (tmp_path / "vectors.csv").write_text("\n".join(lines))
    parsed_df = parsing.parse_fields(
        vector_files.scan_vectors_csv(spark, str(tmp_path))
    )
    assert_rows(parsing.rejected_lines(parsed_df).select("raw_line"), zip(lines))


def test_bom_is_stripped_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "vectors.csv").write_text("\ufeffa,1\n\ufeffb,2", "utf-8")
    assert_rows(
        vector_files.scan_vectors_text(spark, str(tmp_path)), [("a,1",), ("\ufeffb,2",)]
    )


def test_folder_scan_and_listing_preserve_file_names(spark, tmp_path):
    names = ["a.csv", "two words+more.csv", "50%25.txt"]
    for name in names:
        (tmp_path / name).write_text("x,1\n")
    assert_rows(
        vector_files.scan_vector_folder(spark, str(tmp_path)),
        [(n, "x,1") for n in names],
    )
    assert_rows(
        vector_files.list_vector_folder(spark, str(tmp_path)),
        [(n, False) for n in names],
    )


@pytest.mark.parametrize(
    ("last_line", "fault"),
    [
        ("b,1;x", "f.csv has 1 invalid line.*line 3"),
        ("b,1;2;3", "f.csv has vectors of unequal"),
    ],
)
def test_strict_load_error_includes_file_name_and_reason(spark, last_line, fault):
    valid_rows = [(1, "e.csv", "a,7"), (2, "f.csv", "a,1;2")]
    assert validation.strict_load(table(spark, valid_rows, "batch_lines")).count() == 2
    with pytest.raises(validation.RejectedFileError, match=fault):
        validation.strict_load(
            table(spark, [*valid_rows, (3, "f.csv", last_line)], "batch_lines")
        )
