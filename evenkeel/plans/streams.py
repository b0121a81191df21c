"""Plans that replay the stored feeds and run the streaming jobs to completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from evenkeel.jobs.exchange import restore_files
from evenkeel.operators.sketches import sketch_rows_as_text
from evenkeel.plans import inputs
from evenkeel.sources.folders import create_scratch_folder
from evenkeel.sources.journal import Table
from evenkeel.sources.replay import replay_as_stream
from evenkeel.sources.tables import read_table
from evenkeel.streaming import monitors, searches
from evenkeel.streaming.runner import StreamJob
from evenkeel.thresholds import VOLATILE_THRESHOLDS, get_loosest_threshold

_NUM_BATCHES = 2
# Use three micro-batches so that each line of a triple can arrive in a different one.
_NUM_LINE_BATCHES = 3


def stream_file_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count matches per small file over two deliveries, restarting the stream between them."""
    lines_df = read_table(spark, data_dir, "batch_lines")
    landing_folder = create_scratch_folder(spark, "landing")
    journal = inputs.journal(spark, output)
    is_early = F.hash("file_name") < 0
    for delivery, delivery_df in [
        ("early", lines_df.filter(is_early)),
        ("late", lines_df.filter(~is_early)),
    ]:
        with landing_folder.publish(delivery) as staging_folder:
            restore_files(delivery_df, staging_folder / "files")
        searches.search_landing_files(landing_folder).run(journal)
    basename_col = substring_index("file_name", "/", -1)
    return journal.read(searches.FILE_COUNTS).withColumn("file_name", basename_col)


def stream_incremental_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search the main file incrementally, emitting each match when its last line is appended."""
    lines_df = replay_as_stream(
        inputs.main_lines(spark, data_dir), "line", _NUM_LINE_BATCHES
    )
    return _run_and_read_table(
        searches.search_growing_file(lines_df), searches.LINE_MATCHES, output
    )


def stream_request_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each request as it arrives and return the results."""
    requests_df = replay_as_stream(
        inputs.requests(spark, data_dir), "requested_at", _NUM_BATCHES
    )
    job = searches.answer_request_stream(requests_df, inputs.store(spark, data_dir))
    return _run_and_read_table(job, searches.ANSWERS, output)


def stream_match_maintenance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain the store's matches from the change feed and return them."""
    changes_df = replay_as_stream(
        read_table(spark, data_dir, "vector_changes"), "change_id", _NUM_BATCHES
    )
    job = searches.maintain_matches(changes_df, inputs.store(spark, data_dir))
    return _run_and_read_table(job, searches.POOL_MATCHES, output)


def stream_sketch_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a sketch of the incoming increments for each vector ID."""
    job = monitors.sketch_incoming_load(_replay_updates(spark, data_dir))
    sketch_rows_df = sketch_rows_as_text(
        _run_and_read_table(job, monitors.INCOMING_SKETCHES, output)
    )
    return sketch_rows_df.select("vec_id", "r", "updates", "counters")


def stream_vector_variance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each updated vector's variance before and after its increments, and its peak value."""
    job = monitors.track_vector_variance(
        _replay_updates(spark, data_dir), inputs.store(spark, data_dir)
    )
    return _run_and_read_table(job, monitors.VECTOR_STATS, output).drop("vec")


def stream_daily_pool_variance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the variance of hourly incoming load per pool and day."""
    job = monitors.track_daily_variance(
        _replay_updates(spark, data_dir), inputs.store(spark, data_dir)
    )
    return _run_and_read_table(job, monitors.DAILY_STATS, output).drop("hourly")


def stream_triple_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the monitored triples estimated to be volatile after all increments."""
    requests_df = inputs.requests(spark, data_dir)
    store_df = inputs.store(spark, data_dir)
    job = monitors.monitor_triples(
        _replay_updates(spark, data_dir),
        requests_df,
        store_df,
        get_loosest_threshold(VOLATILE_THRESHOLDS).tau,
    )
    return _run_and_read_table(job, monitors.ALERTS, output)


def _replay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, "vector_updates"), "arrived_at", _NUM_BATCHES
    )


def _run_and_read_table(job: StreamJob, table: Table, output: str | None) -> DataFrame:
    return job.run(inputs.journal(job.source.sparkSession, output)).read(table)
