"""Tests that a job cleans up only its own intermediate checkpoints."""

from pathlib import Path

import pytest

from evenkeel.sources.folders import materialize, materialize_with_cleanup


def checkpoints(spark) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def test_cleanup_keeps_only_final_and_preexisting_checkpoints(spark):
    existing_df = materialize(spark.range(10))
    retained_dfs = []
    before = checkpoints(spark)

    def build():
        retained_dfs.append(
            materialize_with_cleanup(lambda: materialize(existing_df.filter("id > 1")))
        )
        retained_dfs.append(materialize(retained_dfs[0].filter("id < 5")))
        return retained_dfs[1]

    result_df = materialize_with_cleanup(build)
    assert len(checkpoints(spark) - before) == 1
    assert (sorted(row.id for row in result_df.collect()), existing_df.count()) == (
        [2, 3, 4],
        10,
    )


def test_failed_job_cleans_up_its_checkpoints(spark):
    before, retained_dfs = checkpoints(spark), []

    def build():
        retained_dfs.append(materialize(spark.range(3)))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        materialize_with_cleanup(build)
    assert checkpoints(spark) <= before
