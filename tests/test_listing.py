"""Tests for executor-side file listing and incremental ingestion that reads only new files."""

import gzip
from pathlib import Path

import pytest

from evenkeel.jobs import exchange
from evenkeel.sources import listing
from evenkeel.sources.folders import Folder
from tests.compare import assert_rows

FILE_TREE = {
    "top.csv": "a,1\n",
    "empty.csv": "",
    "_hidden.csv": "a,1",
    "deep/er/and/deep/est.csv": "b,1;2",
    "50% [of] {all}*/what?+ever.csv": "c,3",
    **{f"wide/{n}/v.csv": f"d,{n}" for n in range(10)},
}
IGNORED_FILES = {
    "_SUCCESS": "",
    "deep/_temporary/0/part": "x,1",
    "wide/.gone.csv.crc": "x",
}


def write_tree(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    return str(root)


@pytest.mark.parametrize("folders_per_task", [1, 500])
def test_lists_files_recursively_on_executors(
    spark, tmp_path, monkeypatch, folders_per_task
):
    monkeypatch.delattr(Folder, "children")
    folder = Folder(
        spark, write_tree(tmp_path / "two words", FILE_TREE | IGNORED_FILES)
    )
    files_df = listing.list_files(folder, folders_per_task)
    assert_rows(files_df, [(name, len(text)) for name, text in FILE_TREE.items()])


def test_lists_files_on_hadoop_only_filesystem(spark, tmp_path):
    root = write_tree(tmp_path / "in", FILE_TREE | IGNORED_FILES)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.trees.link./in", f"file://{root}"
    )
    files_df = listing.list_files(Folder(spark, "viewfs://trees/in"))
    assert_rows(files_df, [(name, len(text)) for name, text in FILE_TREE.items()])


def test_empty_folder_returns_no_files_and_missing_folder_raises(spark, tmp_path):
    assert listing.list_files(Folder(spark, str(tmp_path))).collect() == []
    with pytest.raises(FileNotFoundError):
        listing.list_files(Folder(spark, str(tmp_path / "missing")))


def test_incremental_ingest_reads_only_new_files(tmp_path, journal):
    landing_dir = write_tree(tmp_path / "in", FILE_TREE)
    Path(landing_dir, "old.csv.gz").write_bytes(gzip.compress(b"e,5\n"))
    assert exchange.ingest_folder(landing_dir, journal).count() == 14
    # Corrupt the ingested file so that any attempt to read it again fails.
    Path(landing_dir, "old.csv.gz").write_bytes(b"no archive")
    write_tree(Path(landing_dir), {"deep/new.csv": "f,6"})
    for _ in range(2):
        assert exchange.ingest_folder(landing_dir, journal).count() == 15
    assert journal.batches() == [0, 1]


def test_interrupted_ingest_resumes_after_last_committed_batch(
    tmp_path, journal, monkeypatch
):
    landing_dir = write_tree(tmp_path / "in", FILE_TREE)
    original_load = exchange._load
    batch_sizes = []

    def fail_on_second_batch(parts_df, *args) -> None:
        batch_sizes.append(parts_df.count())
        if len(batch_sizes) == 2:
            raise InterruptedError
        original_load(parts_df, *args)

    monkeypatch.setattr(exchange, "_load", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        exchange.ingest_folder(landing_dir, journal, parts_per_batch=8)
    assert exchange.ingest_folder(landing_dir, journal).count() == 13
    assert 0 < batch_sizes[0] == len(FILE_TREE) - batch_sizes[2]
    assert_rows(journal.read(exchange.LOADED_FILES).select("file_name"), zip(FILE_TREE))
