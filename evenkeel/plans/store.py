"""Plans that inspect, refresh and export the vector store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from evenkeel.functions.vectors import format_vector_line, format_vector, variance
from evenkeel.jobs import exchange, store_refresh
from evenkeel.operators import validation
from evenkeel.operators.updates import weekly_activity
from evenkeel.plans import inputs
from evenkeel.sources.folders import materialize, resolve_output_folder
from evenkeel.sources.tables import read_table
from evenkeel.sources.vector_files import write_vector_file


def vector_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector lengths and value range for each pool."""
    return validation.vector_dimension(inputs.store(spark, data_dir), ["pool_id"])


def vector_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, sum and population variance of each stored vector."""
    return validation.vector_variance(
        inputs.store(spark, data_dir).select("vec_id", "vec")
    )


def export_vector_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the store as vector files, then read back each row's status and exported line."""
    journal = inputs.journal(spark, output)
    exchange.export_store(inputs.store(spark, data_dir), journal)
    return exchange.read_export(journal)


def upsert_vector_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all upserts and deletes and return the updated store."""
    changes_df = read_table(spark, data_dir, "vector_changes")
    journal = inputs.journal(spark, output)
    merged_df = store_refresh.upsert_changes(
        inputs.store(spark, data_dir), changes_df, journal
    )
    return merged_df.select(
        "vec_id", "pool_id", format_vector().alias("elements"), "change_id"
    )


def apply_vector_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the valid vectors after applying all increments."""
    updates_df = read_table(spark, data_dir, "vector_updates")
    journal = inputs.journal(spark, output)
    refreshed_df = store_refresh.apply_updates(
        inputs.store(spark, data_dir), updates_df, journal
    )
    return refreshed_df.select(
        "vec_id", "pool_id", "applied", format_vector().alias("elements")
    )


def update_feed_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the valid, invalid, duplicate and late updates per arrival day."""
    updates_df = read_table(spark, data_dir, "vector_updates")
    folder = resolve_output_folder(spark, output)
    return store_refresh.audit_updates(
        inputs.store(spark, data_dir), updates_df, folder
    )


def event_activity_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's weekly activity to a vector file and return its line and variance."""
    line_col = format_vector_line(
        concat(lit("u"), col("user_id").cast("string"))
    ).alias("raw_line")
    activity_df = weekly_activity(read_table(spark, data_dir, "events"))
    users_df = materialize(
        activity_df.select("user_id", line_col, variance().alias("var"))
    )
    write_vector_file(users_df, resolve_output_folder(spark, output).path)
    return users_df
