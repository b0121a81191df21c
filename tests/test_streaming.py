"""Tests for streaming jobs under restarts, crashes, duplicates and out-of-order input."""

import dataclasses
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from evenkeel.operators.changes import matches_containing
from evenkeel.operators.joins import Lookup
from evenkeel.operators.sketches import sketch_rows_as_text
from evenkeel.plans import streams_sql
from evenkeel.sources.folders import Folder
from evenkeel.sources.replay import read_parquet_stream
from evenkeel.sources.tables import SCHEMAS, create_local_table, read_table
from evenkeel.streaming import monitors, searches
from evenkeel.thresholds import at_most
from tests import brute_force, samples
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import TINY_VECTORS, line, make_timestamp, read_rows, table


class LandingFolder:
    """A landing folder for the rows of one standard table."""

    def __init__(self, spark, directory: Path, name: str) -> None:
        self.folder = Folder(spark, str(directory / name))
        self.name = name
        (directory / name).mkdir()
        self.stream = read_parquet_stream(self.folder, SCHEMAS[name], files_per_batch=1)

    def land(self, rows: list[tuple]) -> None:
        df = table(self.folder.spark, rows, self.name)
        df.coalesce(1).write.mode("append").parquet(self.folder.path)

    def run_in_pieces(self, job, journal, rows: list[tuple], num_batches: int) -> None:
        """Write the rows in random order across batches, restarting the job for each batch."""
        shuffled_rows = random.Random(1).sample(rows, len(rows))
        for batch_index in range(num_batches):
            self.land(shuffled_rows[batch_index::num_batches])
            job.run(journal)


@pytest.fixture
def store(spark, awkward_dir):
    return read_table(spark, awkward_dir, "pool_vectors")


@pytest.fixture
def updates(spark, tmp_path):
    return LandingFolder(spark, tmp_path, "vector_updates")


def test_counts_exactly_once_despite_crashes_before_and_after_commit(
    updates, journal, awkward_dir
):
    job = monitors.sketch_incoming_load(updates.stream)
    rows = samples.make_edge_case_updates()

    def crash_before_commit(batch_df, batch):
        job.process(batch_df, batch)
        raise InterruptedError

    def crash_after_commit(batch_df, _):
        with journal.batch(1) as batch:
            job.process(batch_df, batch)
        raise InterruptedError

    updates.land(rows[:200])
    for crash, expected_batches in [
        (crash_before_commit, []),
        (crash_after_commit, [1]),
    ]:
        with pytest.raises(StreamingQueryException):
            dataclasses.replace(job, process=crash).run(journal)
        assert journal.batches() == expected_batches
    updates.land(rows[150:])
    sketches_df = sketch_rows_as_text(job.run(journal).read(monitors.INCOMING_SKETCHES))
    actual_df = sketches_df.select("vec_id", "r", "updates", "counters")
    assert_matches_sql(actual_df, streams_sql.STREAM_SKETCH_UPDATES, awkward_dir)


def test_vector_stats_match_reference_sql(updates, store, journal, awkward_dir):
    job = monitors.track_vector_variance(updates.stream, store)
    updates.run_in_pieces(job, journal, samples.make_edge_case_updates(), 3)
    stats_df = journal.read(monitors.VECTOR_STATS).drop("vec")
    assert_matches_sql(stats_df, streams_sql.STREAM_VECTOR_VARIANCE, awkward_dir)


def test_tracks_daily_stats_and_late_updates(updates, store, journal, awkward_dir):
    job = monitors.track_daily_variance(updates.stream, store)
    updates.run_in_pieces(job, journal, samples.make_edge_case_updates(), 2)
    daily_stats_df = journal.read(monitors.DAILY_STATS).drop("hourly")
    assert_matches_sql(
        daily_stats_df, streams_sql.STREAM_DAILY_POOL_VARIANCE, awkward_dir
    )
    late_count = journal.read(monitors.LATE_UPDATES).count()
    assert late_count == sum(day.late for day in daily_stats_df.collect()) > 0


def test_alert_is_raised_and_cleared(spark, updates, journal):
    store = table(
        spark,
        [(vec_id, 1, vec) for vec_id, vec in TINY_VECTORS.items()],
        "pool_vectors",
    )
    requests = [
        (1, "a", "b", "c", None, make_timestamp(0)),
        (2, "b", "c", "d", None, make_timestamp(0)),
    ]
    job = monitors.monitor_triples(
        updates.stream, table(spark, requests, "triple_requests"), store, 300
    )
    updates.land([(1, "a", 0, 80, make_timestamp(0), make_timestamp(0))])
    assert_rows(
        job.run(journal).read(monitors.ALERTS), [(1, 0.0, 700.0), (2, 385.25, 385.25)]
    )
    updates.land([(2, "a", 0, -72, make_timestamp(1), make_timestamp(1))])
    assert_rows(job.run(journal).read(monitors.ALERTS), [(2, 385.25, 385.25)])


def test_match_is_appended_by_the_batch_that_completes_it(spark, tmp_path, journal):
    source = LandingFolder(spark, tmp_path, "main_lines")
    lines_df = source.stream.withColumnRenamed("line_no", "line")
    job = searches.search_growing_file(lines_df, block_size=5)
    vectors = list(
        zip(samples.EDGE_CASE_IDS * 2, samples.make_offsetting_vectors(24, 10, seed=1))
    )
    for end in (8, 16, 24):
        source.land(
            [(line_no, line(*vectors[line_no])) for line_no in range(end - 8, end)]
        )
        matches_df = (
            job.run(journal)
            .read(searches.LINE_MATCHES)
            .drop("x_line", "y_line", "z_line")
        )
        assert_rows(
            matches_df,
            [
                row
                for row in brute_force.score_combinations(vectors[:end])
                if row[-1] <= 410
            ],
        )


def test_matches_reflect_store_changes_after_each_batch(
    spark, tmp_path, store, journal
):
    source = LandingFolder(spark, tmp_path, "vector_changes")
    changes = samples.make_edge_case_changes()
    job = searches.maintain_matches(source.stream, store)
    for start, end in [(0, 5), (5, 12), (12, None)]:
        source.land(changes[start:end])
        vectors = {row[0]: row for row in samples.make_edge_case_store()}
        for _, vec_id, pool, _, vec, _ in sorted(
            changes[:end], key=lambda c: (c[-1], c[0])
        ):
            vectors[vec_id] = vec_id, pool, vec
        expected = brute_force.find_pool_matches(vectors.values(), 410)
        assert_rows(job.run(journal).read(searches.POOL_MATCHES), expected)


def test_vector_match_lookup_pushes_down_pool_filter(spark, journal):
    rows = [
        (n, f"a{n}", f"b{n}", f"{prefix}{n}", 0.0) for n in range(50) for prefix in "cd"
    ]
    with journal.batch() as batch:
        batch.replace(
            searches.POOL_MATCHES,
            create_local_table(spark, rows, searches.POOL_MATCHES.schema),
        )
    vector_pools_df = create_local_table(
        spark, [("c7", 7), ("c7", 9), ("a3", 3)], "vec_id string, pool_id long"
    )
    id_lookup = Lookup(
        create_local_table(spark, [("c7",), ("new",)], "vec_id string"), ["vec_id"]
    )
    matches_df = matches_containing(
        journal.read(searches.POOL_MATCHES), id_lookup, vector_pools_df
    ).drop("vec_id")
    assert_rows(matches_df, [(7, "a7", "b7", "c7", 0.0)])
    assert (
        "PushedFilters: [Or(EqualTo(pool_id,"
        in matches_df._jdf.queryExecution().toString()
    )


def test_vector_changing_pools_twice_leaves_no_stale_matches(spark, tmp_path, journal):
    source = LandingFolder(spark, tmp_path, "vector_changes")
    rows = [(f"{name}{pool}", pool, [1, 1]) for pool in (1, 2, 3) for name in "ab"]
    store = table(spark, [*rows, ("m", 1, [2, 2])], "pool_vectors")
    job = searches.maintain_matches(source.stream, store)
    for pool in (2, 3):
        source.land([(pool, "m", pool, False, [2, 2], make_timestamp(pool))])
        expected = [(pool, f"a{pool}", f"b{pool}", "m", 0.0)]
        assert_rows(job.run(journal).read(searches.POOL_MATCHES), expected)


def test_each_request_is_answered_once(spark, tmp_path, store, journal, awkward_dir):
    source = LandingFolder(spark, tmp_path, "triple_requests")
    job = searches.answer_request_stream(source.stream, store)
    source.run_in_pieces(job, journal, read_rows(awkward_dir, "triple_requests"), 2)
    answers_df = job.run(journal).read(searches.ANSWERS)
    assert_matches_sql(answers_df, streams_sql.STREAM_REQUEST_SCORING, awkward_dir)


def test_each_landed_file_is_searched_once(spark, tmp_path, journal):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = searches.search_landing_files(Folder(spark, str(landing_dir)))
    (landing_dir / "tiny.csv").write_text(
        "\n".join(line(*item) for item in TINY_VECTORS.items())
    )
    job.run(journal)
    # This line is intentionally malformed and should be quarantined.
    (landing_dir / "broken.csv").write_text("a,x\n")
    counts_df = job.run(journal).read(searches.FILE_COUNTS).filter("tau = 360")
    assert_rows(counts_df, [("tiny.csv", 360, 10, 7), ("broken.csv", 360, 0, 0)])
    assert_rows(journal.read(searches.QUARANTINE).select("raw_line"), [("a,x",)])


def test_file_counts_support_fractional_thresholds(spark, tmp_path, journal):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "v.csv").write_text("a,0;1\nb,0;0\nc,5;5\n")
    thresholds = [at_most(0.2), at_most(0.25)]
    searches.search_landing_files(Folder(spark, str(landing_dir)), thresholds).run(
        journal
    )
    counts_df = journal.read(searches.build_file_counts_table(thresholds))
    assert_rows(counts_df, [("v.csv", 0.2, 1, 0), ("v.csv", 0.25, 1, 1)])


def test_empty_file_is_counted_once_even_without_other_new_files(
    spark, tmp_path, journal
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = searches.search_landing_files(Folder(spark, str(landing_dir)), [at_most(1)])
    (landing_dir / "v.csv").write_text("a,0;1\nb,0;0\nc,5;5\n")
    for name in ("first.csv", "second.csv"):
        (landing_dir / name).touch()
        (landing_dir / f".{name}.unfinished").touch()
        job.run(journal)
    expected = [("v.csv", 1, 1, 1), ("first.csv", 1, 0, 0), ("second.csv", 1, 0, 0)]
    assert_rows(journal.read(searches.FILE_COUNTS), expected)
