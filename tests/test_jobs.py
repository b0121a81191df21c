"""Tests for batch job outputs, restart behavior and idempotency."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from evenkeel import cli
from evenkeel.jobs import exchange, file_search, pool_search, store_refresh
from evenkeel.jobs.file_search import ParsedFiles
from evenkeel.jobs.reconciliation import reconcile_csv_and_text
from evenkeel.jobs.score_store import ScoreStore, ThresholdNotCoveredError
from evenkeel.kernels.count_min import CountMin
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.sketch_search import SketchSearch
from evenkeel.plans import pools_sql, store_sql
from evenkeel.sources.journal import Journal
from evenkeel.sources.tables import read_table
from evenkeel.thresholds import FLAT_THRESHOLDS, above, at_most, below
from tests import samples
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.samples import TINY_VECTORS, line, table

# The last line is intentionally malformed so that it is rejected.
TINY_FILE_CONTENT = "\n".join(
    [*(line(*item) for item in TINY_VECTORS.items()), "", "broken,1;x"]
)
TINY_EXPECTED_COUNTS = dict(
    zip((threshold.tau for threshold in FLAT_THRESHOLDS), (1, 1, 4, 7, 9))
)


def write_files(directory: Path, **files: str) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / f"{name}.csv").write_text(text)
    return str(directory)


@pytest.fixture
def store(spark, awkward_dir):
    return read_table(spark, awkward_dir, "pool_vectors")


@pytest.fixture
def small_files(spark, tmp_path):
    return ParsedFiles.from_folder(
        spark, write_files(tmp_path / "in", tiny=TINY_FILE_CONTENT, one="a,1")
    )


def test_exact_search_writes_counts_rejects_and_ordered_matches(small_files, folder):
    file_search.exact_search(small_files, folder)
    expected_counts = [("tiny.csv", *count) for count in TINY_EXPECTED_COUNTS.items()]
    assert_rows(
        (folder / "counts").read(),
        expected_counts + [("one.csv", tau, 0) for tau in TINY_EXPECTED_COUNTS],
    )
    rejected_df = (folder / "rejected").read().select("file_name", "raw_line", "reason")
    assert_rows(rejected_df, [("tiny.csv", "broken,1;x", "bad_token")])
    part_files = sorted(Path(folder.path, "matches").glob("*.parquet"))
    seq_numbers = [
        row.seq
        for path in part_files
        for row in folder.spark.read.parquet(str(path)).collect()
    ]
    assert seq_numbers == list(range(1, 10))


def test_sketch_search_writes_summary_and_preview(small_files, folder):
    search = SketchSearch([CountMin(eps=1.0)], [above(800), above(2000)])
    file_search.sketch_search(small_files, folder, search)
    summary_df = (folder / "summary").read()
    assert_rows(
        summary_df.select("file_name", "candidates", "matches", "triple_mean_zeros"),
        [("tiny.csv", 10, 9, 3.6), ("one.csv", 0, 0, None)],
    )
    preview_df = (folder / "preview").read()
    assert_rows(
        preview_df.filter("tau = 2000").select("slot", "text"), [(1, "c,d,e: 2037.50")]
    )
    assert preview_df.filter("tau = 800").count() == 9


def test_restarted_run_skips_completed_jobs(folder, tmp_path):
    main_file = f"{write_files(tmp_path, main=TINY_FILE_CONTENT)}/main.csv"
    command = ["run", main_file, str(tmp_path / "small"), folder.path]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        cli.main(command)
    first_run_files = set(Path(folder.path).rglob("*.parquet"))
    assert {path.parents[1].name for path in first_run_files} == {"sql", "text"}

    write_files(tmp_path / "small", first=TINY_FILE_CONTENT, second=TINY_FILE_CONTENT)
    cli.main(command)
    all_files = set(Path(folder.path).rglob("*.parquet"))
    assert {
        path for path in all_files if path.parents[1].name in ("sql", "text")
    } == first_run_files
    report = {row[:3]: row.n for row in (folder / "report" / "counts").read().collect()}
    assert len(report) == 25
    assert [report[job, 0, 410] for job in ("sql", "text", "small")] == [9, 9, 18]
    assert (report["below", 0.01, 400], report["above", 0.01, 200_000]) == (16, 0)

    cli.main(command)
    assert set(Path(folder.path).rglob("*.parquet")) == all_files


def test_cli_runs_plan(folder, awkward_dir):
    cli.main(["plan", "store.vector_dimension", awkward_dir, folder.path])
    assert_matches_sql(folder.read(), store_sql.VECTOR_DIMENSION, awkward_dir)
    with pytest.raises(SystemExit):
        cli.main(["plan", "store.no_such_plan", awkward_dir, folder.path])


def test_ingest_loads_each_file_once(journal, tmp_path):
    landing_dir = write_files(tmp_path / "in", tiny=TINY_FILE_CONTENT)
    cli.main(["ingest", landing_dir, journal.folder.path])
    assert exchange.ingest_folder(landing_dir, journal).count() == 5
    write_files(tmp_path / "in", later="z,1;2")
    assert exchange.ingest_folder(landing_dir, journal).count() == 6
    expected_files = [("tiny.csv", 5, 1, 1), ("later.csv", 1, 0, 0)]
    assert_rows(journal.read(exchange.LOADED_FILES), expected_files)
    quarantined_df = journal.read(exchange.QUARANTINE)
    assert_rows(quarantined_df, [("tiny.csv", "broken,1;x", "bad_token", 1, "x")])


def test_same_named_files_in_different_subfolders_are_distinct(
    spark, journal, tmp_path
):
    landing_dir = write_files(tmp_path / "in")
    write_files(tmp_path / "in" / "d1", v="a,1;2\nb,2;1")
    exchange.ingest_folder(landing_dir, journal)
    write_files(tmp_path / "in" / "d2", v="c,0;0")
    loaded_df = exchange.ingest_folder(landing_dir, journal).select("file_name", "id")
    assert_rows(loaded_df, [("d1/v.csv", "a"), ("d1/v.csv", "b"), ("d2/v.csv", "c")])
    files = ParsedFiles.from_folder(spark, landing_dir)
    assert file_search.exact_search(files, journal.folder / "search").count() == 0


def test_empty_files_are_counted_and_hidden_files_are_reported(
    spark, journal, tmp_path
):
    landing_dir = write_files(tmp_path / "in", _x="a,1", empty="", one="a,1")
    Path(landing_dir, "_SUCCESS").touch()
    for _ in range(2):
        exchange.ingest_folder(landing_dir, journal)
    expected_files = [("_x.csv", 0, 0, 1), ("empty.csv", 0, 0, 0), ("one.csv", 1, 0, 0)]
    assert_rows(journal.read(exchange.LOADED_FILES), expected_files)
    output = journal.folder / "search"
    file_search.exact_search(ParsedFiles.from_folder(spark, landing_dir), output)
    assert (output / "counts").read().filter(
        "file_name = 'empty.csv' AND n = 0"
    ).count() == 5
    rejected_df = (output / "rejected").read().select("file_name", "reason")
    assert_rows(rejected_df, [("_x.csv", "hidden_file")])


def test_export_is_ingested_as_one_file_per_pool(spark, journal):
    rows = [("a", 7, [1, -2]), ("b", 7, [3]), ("c", -8, [4])]
    export_dir = exchange.export_store(table(spark, rows, "pool_vectors"), journal)
    loaded_df = exchange.ingest_folder(export_dir, Journal(journal.folder / "again"))
    assert_rows(
        loaded_df, [(f"pool_id={pool}", vec_id, vec) for vec_id, pool, vec in rows]
    )


def test_strict_search_rejects_invalid_files_and_reports_reasons(folder, tmp_path):
    landing_dir = write_files(
        tmp_path / "in",
        bad=TINY_FILE_CONTENT,
        ragged="a,1\nb,1;2",
        ok="a,1\n\nb,2\nc,3",
    )
    result_df = file_search.strict_search(landing_dir, folder).select(
        "status", "vectors", "z_id"
    )
    assert_rows(
        result_df, [("bad_line", 0, None), ("ragged", 0, None), ("loaded", 3, "c")]
    )
    assert_rows(
        (folder / "vectors").read().groupBy("file_name").count(), [("ok.csv", 3)]
    )
    assert dict((folder / "refused").read().select("file_name", "fault").collect()) == {
        "bad.csv": "1 invalid, such as bad_token in broken",
        "ragged.csv": "lengths from 1 to 2",
    }


def test_reconciliation_traces_differences_to_source_lines(spark, folder):
    lines = ["a,1;2", '"b",2;1', "c,0;0", 'd,"9;90"', ",90;9"]
    lines_df = table(spark, list(enumerate(lines)), "line long, raw_line string")
    assert_rows(
        reconcile_csv_and_text(lines_df, folder), [(0, 1, 2, "renamed", 0.0, 0.0)]
    )
    differences_df = (folder / "differences").read().select("line", "outcome")
    assert_rows(differences_df, [(1, "renamed"), (3, "csv_only"), (4, "text_only")])
    assert (folder / "counts").read().filter("n = 1").count() == 10


def test_score_store_serves_only_fully_covered_thresholds(spark, folder):
    cohorts = Cohorts(
        table(spark, list(TINY_VECTORS.items()), "id string, vec array<int>")
    )
    ScoreStore.build(cohorts, folder, "scores", up_to=120, over=390)
    score_store = ScoreStore(folder / "scores")
    score_store.answer(
        [at_most(118.75), below(118.75), above(400), above(1e9)], folder / "counts"
    )
    expected_counts = [
        ("at_most", 118.75, 3),
        ("below", 118.75, 2),
        ("above", 400.0, 1),
        ("above", 1e9, 0),
    ]
    assert_rows((folder / "counts").read(), expected_counts)
    for threshold in (at_most(120.5), below(400), above(389)):
        with pytest.raises(ThresholdNotCoveredError):
            score_store.matches(threshold)


def test_cli_plan_writes_reports_to_tables_directory(folder, awkward_dir):
    result_dir = folder / "result"
    tables_dir = folder / "tables"
    cli.main(
        [
            "plan",
            "store.update_feed_audit",
            awkward_dir,
            result_dir.path,
            "--tables",
            tables_dir.path,
        ]
    )
    assert (tables_dir / "quarantine").read().count() > 0


def test_export_overwrites_previous_export(spark, store, journal):
    exchange.export_store(store, journal)
    smaller_df = table(
        spark, [("a", 7, [1, -2]), ("b,c", 7, [3]), ("d", 8, [])], "pool_vectors"
    )
    export_dir = Path(exchange.export_store(smaller_df, journal).removeprefix("file:"))
    assert [path.name for path in export_dir.glob("pool_id=*")] == ["pool_id=7"]
    assert [path.parent for path in Path(journal.folder.path).rglob("pool_id=*")] == [
        export_dir
    ]
    assert_rows(
        exchange.read_export(journal),
        [
            ("a", 7, "written", "a,1;-2"),
            ("b,c", 7, "bad_id", None),
            ("d", 8, "bad_vector", None),
        ],
    )


def test_resumed_pool_search_skips_completed_pools(spark, store, awkward_dir, journal):
    pools_df = read_table(spark, awkward_dir, "pools")
    pool_search.search_pools(store, pools_df, journal, slices=4, stop_after=1)
    assert_rows(journal.read(pool_search.COMPLETED_POOLS), [(-9, 410), (1, 400)])
    pool_search.search_pools(store, pools_df, journal, slices=2)
    matches_df = pool_search.search_pools(store, pools_df, journal)
    assert (
        journal.batches() == [0, 1, 2]
        and journal.read(pool_search.COMPLETED_POOLS).count() == 8
    )
    assert_matches_sql(matches_df, pools_sql.RESUMABLE_POOL_SEARCH, awkward_dir)
    reasons_df = journal.read(pool_search.INVALID_VECTORS).select("reason")
    assert_rows(reasons_df, [("null",), ("empty",), ("null_element",)])


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, store, awkward_dir, journal
):
    changes = samples.make_edge_case_changes()
    for batch in (changes[:5], changes[9:], changes[3:9], changes[:5]):
        merged_df = store_refresh.upsert_changes(
            store, table(spark, batch, "vector_changes"), journal
        )
    _, sql_rows = run_sql(store_sql.UPSERT_VECTOR_CHANGES, awkward_dir)
    expected = [(vec_id, pool, change_id) for vec_id, pool, _, change_id in sql_rows]
    assert_rows(merged_df.select("vec_id", "pool_id", "change_id"), expected)


def test_apply_updates_is_idempotent(spark, store, awkward_dir, journal):
    updates = samples.make_edge_case_updates()
    for batch in (updates[:250], updates, updates):
        vectors_df = store_refresh.apply_updates(
            store, table(spark, batch, "vector_updates"), journal
        )
    _, expected = run_sql(store_sql.APPLY_VECTOR_UPDATES, awkward_dir)
    assert dict(vectors_df.dtypes)["vec"] == "array<bigint>"
    assert_rows(
        vectors_df, [(*row[:3], list(map(int, row[3].split(";")))) for row in expected]
    )


def test_audit_quarantines_all_invalid_updates(spark, store, awkward_dir, folder):
    updates_df = read_table(spark, awkward_dir, "vector_updates")
    audit_df = store_refresh.audit_updates(store, updates_df, folder)
    invalid_counts = (
        audit_df.filter("status != 'ok'").groupBy("status").sum("updates").collect()
    )
    assert len(invalid_counts) == 4
    assert_rows(
        (folder / "quarantine").read().groupBy("status").count(), invalid_counts
    )
