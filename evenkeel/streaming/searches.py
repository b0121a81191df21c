"""Incremental searches over streams of files, lines, requests and vector changes."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from evenkeel.jobs.exchange import QUARANTINE
from evenkeel.jobs.file_search import ParsedFiles
from evenkeel.kernels import screening
from evenkeel.kernels.tile import Combinations, Tile
from evenkeel.operators import changes as feed
from evenkeel.operators import parsing
from evenkeel.operators.cohorts import (
    Cohorts,
    complete_light_pairs,
    pack_pairs,
    pool_cohorts,
)
from evenkeel.operators.joins import Lookup
from evenkeel.operators.reports import threshold_sweep
from evenkeel.operators.requests import evaluate_requests, prefilter_requested_rows
from evenkeel.operators.search import (
    TRIPLE_IDS,
    TRIPLE_SCHEMA,
    added_triples,
    flat_triples,
    make_listing_reducer,
)
from evenkeel.operators.tiling import BLOCK_SIZE, grid_tiles
from evenkeel.operators.trends import smooth_cohorts, with_trends
from evenkeel.session import run_concurrently
from evenkeel.sources.folders import Folder, materialize
from evenkeel.sources.journal import Batch, Table
from evenkeel.sources.tables import SCHEMAS
from evenkeel.sources.vector_files import list_vector_parts, stream_vector_folder
from evenkeel.streaming.runner import StreamJob
from evenkeel.thresholds import FLAT_THRESHOLDS, FLAT_TAU, Threshold, tau_field_ddl


def build_file_counts_table(thresholds: Sequence[Threshold]) -> Table:
    """Define the `search_landing_files` output table. ``tau`` is an int if all thresholds are."""
    tau_field = tau_field_ddl(threshold.tau for threshold in thresholds)
    return Table(
        "counts", f"file_name string, {tau_field}, candidates bigint, n bigint"
    )


FILE_COUNTS = build_file_counts_table(FLAT_THRESHOLDS)

PATTERNS = Table("patterns", "vec_length int, patterns binary, axes binary")
LINES = Table(
    "lines",
    "vec_length int, line bigint, id string, vec array<int>, trend array<bigint>",
)
LIGHT_PAIRS = Table("light_pairs", f"{LINES.schema}, {screening.PACK_SCHEMA}")
LINE_MATCHES = Table(
    "matches",
    f"x_line bigint, y_line bigint, z_line bigint, {TRIPLE_SCHEMA}, var double",
)

ANSWERS = Table(
    "answers", "request_id bigint, request_day date, status string, var double"
)

LATEST_CHANGES = Table("changes", SCHEMAS["vector_changes"], key=("vec_id",))
POOL_MATCHES = Table(
    "matches",
    f"pool_id bigint, {TRIPLE_SCHEMA}, var double",
    tuple(TRIPLE_IDS),
    index="pool_id",
)


def search_landing_files(
    landing_dir: Folder,
    thresholds: Sequence[Threshold] = FLAT_THRESHOLDS,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Count the matches in each file arriving in a landing folder, and quarantine invalid lines.

    See `stream_vector_folder` for how files must arrive. Empty files produce no streaming rows, so
    each batch also lists the folder to pick up empty files that have no counts yet.
    """
    spark = landing_dir.spark
    table = build_file_counts_table(thresholds)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        parts = list_vector_parts(spark, landing_dir.path).filter("NOT hidden")
        empty_files = parts.groupBy("file_name", "hidden").agg(
            F.sum("bytes").alias("bytes")
        )
        empty_files = empty_files.filter("bytes = 0").join(
            batch.journal.read(table), "file_name", "anti"
        )
        files = ParsedFiles.of(
            parsing.parse_files(batch_df, empty_files), ["file_name"]
        )
        counts = threshold_sweep(files.cohorts, thresholds, files.names)
        run_concurrently(
            batch_df.sparkSession,
            lambda: batch.append(table, counts),
            lambda: batch.append(QUARANTINE, files.rejected),
        )

    return StreamJob(
        stream_vector_folder(spark, landing_dir.path, files_per_batch), process_batch
    )


def search_growing_file(
    lines: DataFrame, tau: float = FLAT_TAU, block_size: int = BLOCK_SIZE
) -> StreamJob:
    """Append each match in a stream of ``line`` and ``raw_line`` once all its lines have arrived.

    Light pairs are persisted, so existing lines are never compared with each other again. A new
    match combines either a new light pair with any line, or an existing light pair with a new line.

    Smooth loads produce too many light pairs to persist. Once a length cohort is found to be
    smooth, its pairs are no longer written or read, and new lines are matched by `added_triples`.
    """
    label_cols = "line", "id"

    def find_new_light_pairs(tile: Tile) -> Iterator[Combinations]:
        for pairs in screening.light_pairs(tile, tau):
            # Deduplicate pairs of two new lines, which appear in both orders.
            new, other = pairs.members
            yield pairs[
                ~tile.column("is_new")[other] | (tile.ranks[new] < tile.ranks[other])
            ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        old_lines = batch.journal.read(LINES)
        vectors = parsing.valid_vectors(parsing.parse_lines(batch_df))
        vectors = materialize(vectors.withColumn("vec_length", size("vec")))
        patterns = _get_or_learn_patterns(vectors, old_lines, batch, tau, block_size)
        without_trends = vectors.withColumn("trend", lit(None).cast("array<bigint>"))
        new_lines = batch.append(
            LINES, with_trends(vectors, patterns) if patterns else without_trends
        )
        tables = old_lines, new_lines, batch.journal.read(LIGHT_PAIRS)
        if smooth := smooth_cohorts(patterns):
            existing, added = (
                smooth.join(table, "semi").drop("trend") for table in tables[:2]
            )
            smooth_matches = added_triples(
                existing, added, tau, labels=label_cols, block_size=block_size
            )
            pair_matches = match_by_light_pairs(
                *(smooth.join(table, "anti") for table in tables), batch
            )
            batch.append(LINE_MATCHES, pair_matches.unionByName(smooth_matches))
        else:
            batch.append(LINE_MATCHES, match_by_light_pairs(*tables, batch))

    def match_by_light_pairs(
        old_lines: DataFrame, new_lines: DataFrame, old_pairs: DataFrame, batch: Batch
    ) -> DataFrame:
        all_lines = _union_with_flag("is_new", new_lines, old_lines)
        tiles = grid_tiles(
            all_lines.filter("is_new"), all_lines, ["vec_length"], None, block_size
        )
        new_pairs = batch.append(LIGHT_PAIRS, pack_pairs(tiles, find_new_light_pairs))

        pairs = _union_with_flag("new_pairs", new_pairs, old_pairs)
        third_members = _union_with_flag(
            "new_pairs", all_lines.drop("is_new"), new_lines
        )
        tiles = grid_tiles(
            pairs, third_members, ["vec_length", "new_pairs"], "pack", block_size
        )
        matches = complete_light_pairs(
            tiles, tau, *make_listing_reducer(new_lines, 3, label_cols)
        )
        return matches.select(LINE_MATCHES.columns)

    return StreamJob(lines, process_batch)


def _get_or_learn_patterns(
    new_lines: DataFrame,
    old_lines: DataFrame,
    batch: Batch,
    tau: float,
    block_size: int,
) -> Lookup | None:
    """Return the patterns per vector length, if any. Once learned, they are never updated."""
    patterns = batch.journal.read(PATTERNS)
    known_lengths = Lookup(patterns.select("vec_length"), ["vec_length"], stored=True)
    without_patterns = known_lengths.join(
        new_lines.unionByName(old_lines.drop("trend")), "anti"
    )
    if new_patterns := Cohorts(without_patterns, block_size=block_size).patterns(tau):
        patterns = patterns.unionByName(batch.append(PATTERNS, new_patterns.table))
    elif not known_lengths:
        return None
    return Lookup(patterns, ["vec_length"], stored=True)


def _union_with_flag(
    flag_col: str, true_df: DataFrame, false_df: DataFrame
) -> DataFrame:
    flagged = true_df.withColumn(flag_col, lit(True))
    return flagged.unionByName(false_df.withColumn(flag_col, lit(False)))


def answer_request_stream(requests: DataFrame, store: DataFrame) -> StreamJob:
    """Score each streaming request against a static store and append the result."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch.append(
            ANSWERS,
            evaluate_requests(batch_df, prefilter_requested_rows(batch_df, store)),
        )

    return StreamJob(requests, process_batch)


def maintain_matches(
    changes: DataFrame,
    store: DataFrame,
    tau: float = FLAT_TAU,
    block_size: int = BLOCK_SIZE,
) -> StreamJob:
    """Incrementally maintain the store's matches from a change stream.

    The store is never copied: the journal holds each vector's latest change as an overlay. Each
    batch retracts the matches of its changed vectors, looking them up by the vectors' previous
    pools, and searches their current pools for new matches.
    """

    def initialize_matches(batch: Batch) -> None:
        batch.replace(POOL_MATCHES, flat_triples(pool_cohorts(store, block_size), tau))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        ids = batch_df.select("vec_id").distinct()
        changed_ids = Lookup(ids.withColumn("edition", lit(feed.AFTER)), ["vec_id"])
        prior_changes = batch.journal.read(LATEST_CHANGES)
        latest = materialize(
            feed.latest_changes(
                changed_ids.join(prior_changes, "semi").unionByName(batch_df)
            )
        )
        upserts = latest.filter(~col("is_delete"))
        prior_versions = store.unionByName(prior_changes.select(store.columns))
        overlay, pools, stale_matches = run_concurrently(
            batch_df.sparkSession,
            lambda: batch.merge(LATEST_CHANGES, latest),
            lambda: Lookup(upserts.select("pool_id").distinct(), ["pool_id"]),
            lambda: feed.matches_containing(
                batch.journal.read(POOL_MATCHES), changed_ids, prior_versions
            ),
        )
        unchanged = pools.join(store, "semi").join(overlay, "vec_id", "anti")
        changed = pools.join(overlay.filter(~col("is_delete")), "semi").select(
            store.columns
        )
        vectors = changed_ids.join(unchanged.unionByName(changed), "left")
        new_matches = feed.changed_matches(
            vectors.fillna(feed.UNCHANGED, ["edition"]), tau, block_size
        )
        batch.merge(POOL_MATCHES, new_matches, deletions=stale_matches)

    return StreamJob(changes, process_batch, initialize_matches)
