"""Test that directories of many small files are written and read with low per-file overhead."""

import gzip
from pathlib import Path

import pytest
from pyspark import TaskContext

from evenkeel.jobs import exchange, file_search
from evenkeel.sources import text_parts, vector_files
from tests.compare import assert_rows
from tests.samples import table

LINES_SCHEMA = "file_name string, raw_line string"
FILE_NAMES = [
    "a.csv",
    "50% [of] {all}*/what?+ever",
    "x=y:#'\"\\^\t",
    "_é.gz",
    "..",
    "",
    None,
]


def read_partition_lines(root: Path) -> list[tuple[str, bytes]]:
    part_files = root.glob("*/part-*")
    return sorted(
        (p.parent.name, line)
        for p in part_files
        for line in p.read_bytes().splitlines(True)
    )


def test_partitioned_write_matches_spark_without_checksum_files(spark, tmp_path):
    lines_df = table(
        spark,
        [(n, line) for n in FILE_NAMES for line in ("é,1;2", "é,1;2", "", None)],
        LINES_SCHEMA,
    )
    actual_dir = tmp_path / "two words"
    expected_dir = tmp_path / "plain"
    vector_files.write_partitioned_lines(lines_df, str(actual_dir), "file_name")
    lines_df.write.partitionBy("file_name").text(str(expected_dir))
    assert read_partition_lines(actual_dir) == read_partition_lines(
        expected_dir
    ) and len(read_partition_lines(actual_dir)) == 4 * len(FILE_NAMES)
    assert not list(actual_dir.rglob("*.crc"))
    with pytest.raises(FileExistsError):
        vector_files.write_partitioned_lines(lines_df, str(actual_dir), "file_name")


def test_task_retry_does_not_duplicate_lines(spark, folder, monkeypatch):
    def fail_on_first_attempt(name: str) -> str:
        if name == "c" and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return name

    monkeypatch.setattr(text_parts, "_escape", fail_on_first_attempt)
    rows = [(name, "v,1") for name in "abcd"]
    vector_files.write_partitioned_lines(
        table(spark, rows, LINES_SCHEMA), folder.path, "file_name"
    )
    assert_rows(vector_files.scan_vector_folder(spark, folder.path), rows)


def test_partitioned_write_supports_hadoop_only_filesystems(spark, tmp_path):
    mount_conf_key = "fs.viewfs.mounttable.parts.link./out"
    spark._jsc.hadoopConfiguration().set(mount_conf_key, tmp_path.as_uri())
    lines_df = table(spark, [("a", "v,1")], LINES_SCHEMA)
    vector_files.write_partitioned_lines(
        lines_df, "viewfs://parts/out/files", "file_name"
    )
    assert read_partition_lines(tmp_path / "files") == [("file_name=a", b"v,1\n")]


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("many")
    for n in range(400):
        (root / f"{n}.csv").write_text("a,1;2\nb,2;1\nc,5;5\n")
    return str(root)


def test_strict_search_loads_many_files_in_few_tasks(many_files, folder):
    matches_df = file_search.strict_search(many_files, folder)
    assert_rows(
        matches_df, [(f"{n}.csv", "loaded", 3, "a", "b", "c", 0.0) for n in range(400)]
    )
    assert len(folder.glob("vectors/part-*")) <= 5


def test_ingest_loads_many_files_in_few_tasks(many_files, journal):
    vectors_df = exchange.ingest_folder(many_files, journal)
    assert vectors_df.count() == 1_200 and len(vectors_df.inputFiles()) <= 5


def test_searches_parse_many_files_in_few_tasks(spark, many_files):
    files = file_search.ParsedFiles.from_folder(spark, many_files)
    assert (
        files.cohorts.members.count() == 1_200
        and files.lines.rdd.getNumPartitions() <= 6
    )


def test_search_does_not_list_small_files_on_driver(spark, many_files, monkeypatch):
    monkeypatch.setattr(
        vector_files, "scan_text_below", lambda *_: pytest.fail("listed again")
    )
    assert (
        file_search.ParsedFiles.from_folder(spark, many_files).cohorts.members.count()
        == 1_200
    )


def test_scan_of_listed_files_matches_spark_text_reader(spark, tmp_path, monkeypatch):
    # Synthetic test files, some deliberately corrupted.
    files = {
        "ends.csv": b"a,1\r\nb,2\rc,3\n\n\r\r\nd,4",
        "mark.txt": b"\xef\xbb\xbfa,1\n\xef\xbb\xbfb,2\n",
        "only mark": b"\xef\xbb\xbf",
        "blank after mark": b"\xef\xbb\xbf\n",
        "50% [é]+/bytes.csv": b"\xff\xc3,1\x00\x0b\x0c\x1c\xc2\x85\xe2\x80\xa8;2\n",
        "empty.csv": b"",
        "_hidden.csv": b"a,1\n",
        "large.csv": b"a,1;2\n" * 100,
        "packed.csv.gz": gzip.compress(b"a,1\nb,2\n"),
    }
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
    monkeypatch.setattr(vector_files, "_MAX_WHOLE_BYTES", 100)
    monkeypatch.setattr(text_parts, "_BATCH_BYTES", 20)
    lines_df, listing_df = vector_files.scan_and_list_vector_folder(
        spark, str(tmp_path)
    )
    spark_lines_df = vector_files.scan_vector_folder(spark, str(tmp_path))
    actual_df, expected_df = (
        df.selectExpr("file_name", "hex(raw_line)") for df in (lines_df, spark_lines_df)
    )
    assert_rows(actual_df, expected_df.collect())
    assert_rows(
        listing_df, vector_files.list_vector_folder(spark, str(tmp_path)).collect()
    )
    assert sorted(Path(path).name for path in lines_df.inputFiles()) == [
        "large.csv",
        "packed.csv.gz",
    ]
