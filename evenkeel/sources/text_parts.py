"""Read and write many small text files on the executors, using the ``partitionBy`` layout.

Spark's writer sets permissions on every folder, file and checksum, often spawning a process for
each on a mounted disk, and the driver then moves the folders into place sequentially. For small
files, this overhead far exceeds the write time. Similarly, Spark's reader lists every file on the
driver and spends more time opening a small file than reading it.
"""

import codecs
import itertools
import re
import uuid
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_BUFFER_BYTES = 1 << 16
_BATCH_BYTES = 1 << 20


def write_parts(
    lines_df: DataFrame, partition_col: str, folder_uri: str, staging_uri: str
) -> None:
    """Write ``raw_line`` values as one part file per task in each ``<partition_col>=<value>`` folder.

    Each part file is written to the staging folder and then renamed. All attempts of a task use the
    same final file name, so retries do not duplicate lines.
    """
    job_id = uuid.uuid4()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(folder_uri)
        staging_path = f"{fs.FileSystem.from_uri(staging_uri)[1]}/{uuid.uuid4().hex}"
        part_name = f"part-{TaskContext.get().partitionId():05d}-{job_id}.txt"
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for partition_value, partition_rows in itertools.groupby(rows, itemgetter(0)):
            with file_system.open_output_stream(
                staging_path, buffer_size=_BUFFER_BYTES
            ) as stream:
                for _, line in partition_rows:
                    stream.write((line or b"") + b"\n")
            partition_path = f"{root.rstrip('/')}/{_escape(partition_col)}={_escape(partition_value)}"
            file_system.create_dir(partition_path)
            file_system.move(staging_path, f"{partition_path}/{part_name}")
        return iter(())

    partition_expr = coalesce(
        nullif(col(partition_col).cast("string"), lit("")), lit(_DEFAULT_PARTITION_NAME)
    )
    keyed_df = lines_df.select(
        partition_expr.alias("name"), col("raw_line").cast("binary")
    )
    keyed_df.sortWithinPartitions("name").mapInArrow(
        write_partition, "name string"
    ).collect()
    file_system, root = fs.FileSystem.from_uri(folder_uri)
    file_system.open_output_stream(f"{root.rstrip('/')}/_SUCCESS").close()


def read_parts(parts: DataFrame, partition_col: str, folder_uri: str) -> DataFrame:
    """Read small uncompressed files into ``raw_line``, given their ``path`` relative to a folder.

    Each line keeps its file's value of the string column ``partition_col``. As in Spark's reader,
    LF, CR and CRLF end a line, a leading byte order mark is dropped, and other bytes are preserved.
    """
    schema = pa.schema({"name": pa.string(), "raw_line": pa.binary()})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(folder_uri)
        partition_values = []
        lines = []
        buffered_bytes = 0
        for partition_value, path in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            with file_system.open_input_file(f"{root.rstrip('/')}/{path}") as file:
                content = file.read().removeprefix(codecs.BOM_UTF8)
            for line in content.splitlines():
                partition_values.append(partition_value)
                lines.append(line)
                buffered_bytes += len(partition_value) + len(line)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch([partition_values, lines], schema)
                    partition_values = []
                    lines = []
                    buffered_bytes = 0
        yield pa.record_batch([partition_values, lines], schema)

    lines_df = parts.select(partition_col, "path").mapInArrow(
        read_partition, "name string, raw_line binary"
    )
    return lines_df.select(
        col("name").alias(partition_col), col("raw_line").cast("string")
    )


def _escape(name: str) -> str:
    return _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
