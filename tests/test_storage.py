"""Tests for folder publishing and journal batch commits."""

import time
from pathlib import Path

import pytest

from evenkeel.operators.joins import Lookup
from evenkeel.sources.folders import materialize, create_scratch_folder
from evenkeel.sources.journal import Journal, Table
from tests.compare import assert_rows
from tests.samples import table

LOG_TABLE = Table("log", "name string, value int")
LATEST_TABLE = Table("latest", "name string, value int", key=("name",))


def test_scratch_folders_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_folder(spark, "work").path.startswith(checkpoint_dir)
    materialized_df = materialize(spark.range(3))
    assert any(Path(checkpoint_dir).glob("*/rdd-*")) and materialized_df.count() == 3


def test_materialize_cleans_up_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    before = list_shuffle_files()
    shuffled_df = spark.range(100).repartition(3)
    materialized_df = materialize(shuffled_df)
    deadline = time.monotonic() + 20
    while list_shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        list_shuffle_files() <= before
        and materialized_df.count() == shuffled_df.count() == 100
    )


def test_publish_does_not_overwrite_existing_folder(spark, folder):
    with folder.publish("result") as staging_folder:
        (staging_folder / "rows").write(spark.range(1))
    with pytest.raises(FileExistsError), folder.publish("result") as staging_folder:
        (staging_folder / "rows").write(spark.range(2))
    assert (folder / "result" / "rows").read().count() == 1


def test_failed_batch_is_rolled_back(spark, journal):
    with journal.batch() as batch:
        batch.append(LOG_TABLE, table(spark, [("a", 1)], LOG_TABLE.schema))
    with pytest.raises(InterruptedError), journal.batch() as batch:
        batch.append(LOG_TABLE, table(spark, [("b", 2)], LOG_TABLE.schema))
        raise InterruptedError
    assert journal.batches() == [0] and not journal.folder.glob("_drafts/*")
    assert_rows(journal.read(LOG_TABLE), [("a", 1)])
    assert_rows(journal.read(LATEST_TABLE), [])


def test_merge_upserts_and_deletes_keys_across_compactions(spark, folder):
    journal, expected = Journal(folder, max_layers=3), {}
    steps = [("ab", ""), ("bc", "a"), ("c", "c"), ("a", "b"), ("", "c")]
    for value, (upsert_keys, delete_keys) in enumerate(steps):
        upserts_df = table(
            spark, [(name, value) for name in upsert_keys], LATEST_TABLE.schema
        )
        with journal.batch() as batch:
            batch.merge(
                LATEST_TABLE, upserts_df, table(spark, list(delete_keys), "name string")
            )
        expected = {k: v for k, v in expected.items() if k not in delete_keys}
        expected |= dict.fromkeys(upsert_keys, value)
        assert_rows(journal.read(LATEST_TABLE), expected.items())
    assert len(journal.paths(LATEST_TABLE.name)) == 2


def test_small_key_lookup_is_pushed_down_to_indexed_table_scans(spark, journal, capsys):
    indexed_table = Table(
        "indexed", LATEST_TABLE.schema, LATEST_TABLE.key, index="name"
    )
    for rows in ([("b", 1), ("a", 1), ("c", 1)], [("b", 2)]):
        with journal.batch() as batch:
            batch.merge(
                indexed_table, table(spark, rows, indexed_table.schema).coalesce(1)
            )
    assert [row.name for row in journal.layers(indexed_table)[0].collect()] == [
        "a",
        "b",
        "c",
    ]
    key_lookup = Lookup(table(spark, ["b"], "name string"), ["name"])
    matched_df = key_lookup.join(journal.read(indexed_table), "semi")
    matched_df.explain("formatted")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert scans and all("EqualTo(name,b)" in scan for scan in scans)
    assert_rows(matched_df, [("b", 2)])
