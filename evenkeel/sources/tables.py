"""Schemas and helpers for the Parquet tables in a data folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "main_lines": "line_no bigint, raw_line string",
    "batch_lines": "line_id bigint, file_name string, raw_line string",
    "pools": "pool_id bigint, site string, tau int",
    "pool_vectors": "vec_id string, pool_id bigint, vec array<int>",
    "vector_changes": (
        "change_id bigint, vec_id string, pool_id bigint, is_delete boolean, vec array<int>, "
        "changed_at timestamp_ntz"
    ),
    "vector_updates": (
        "update_id bigint, vec_id string, pos int, amount int, event_at timestamp_ntz, "
        "arrived_at timestamp_ntz"
    ),
    "triple_requests": (
        "request_id bigint, x_id string, y_id string, z_id string, tau int, "
        "requested_at timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def repartition_small_scan(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a scan before expensive work if it has too few partitions to use the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_col)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation so that the optimizer knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )
