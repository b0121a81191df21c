"""Stream Parquet files from landing folders and replay stored feeds through them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from evenkeel.sources.folders import Folder, create_scratch_folder
from evenkeel.sources.vector_files import KEEP_OLD_FILES_OPTIONS


def read_parquet_stream(
    landing_folder: Folder, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in a landing folder as a stream."""
    options = KEEP_OLD_FILES_OPTIONS | {"maxFilesPerTrigger": files_per_batch}
    return (
        landing_folder.spark.readStream.schema(schema)
        .options(**options)
        .parquet(landing_folder.path)
    )


def replay_as_stream(df: DataFrame, arrival_col: str, num_batches: int) -> DataFrame:
    """Replay a table in ``num_batches`` micro-batches, range-partitioned by ``arrival_col``."""
    files_per_batch = max(math.ceil(df.rdd.getNumPartitions() / num_batches), 1)
    landing_folder = create_scratch_folder(df.sparkSession, "landing")
    landing_folder.write(
        df.repartitionByRange(files_per_batch * num_batches, arrival_col)
    )
    return read_parquet_stream(landing_folder, df.schema, files_per_batch)
