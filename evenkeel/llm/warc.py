"""Web archives: WARC 1.1 records in seekable Zstandard bundles, with an index of their locations.

An archive is a folder of ``*.warc.zst`` bundles and an ``index`` Parquet table. Spark expressions
build and parse the records; Python tasks only handle framing and file I/O through `pyarrow.fs`.
The folder must therefore be on HDFS or on a mount shared by all nodes.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    count,
    ifnull,
    length,
    lit,
    lpad,
    md5,
    position,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha1,
    split,
    str_to_map,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from evenkeel.functions.columns import evaluate_once
from evenkeel.llm.batches import runs
from evenkeel.llm.seekable import FrameReader, FrameWriter
from evenkeel.llm.words import sizes_to_offsets
from evenkeel.operators.joins import Lookup
from evenkeel.sources.folders import Folder

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 512 << 20
INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)\r\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's conv and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archive(
    pages: DataFrame,
    parent: Folder,
    name: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
    level: int = 3,
) -> Folder:
    """Write one record per page (``page_id``, ``url``, ``html``) to the new archive ``name``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id gets a response record and the others get revisit records. Duplicate rows produce
    duplicate records, and a page with a null id is always a response. Null html becomes an empty
    payload, and a null URL becomes ``about:blank``. A record never spans frames, regardless of
    size. Other columns are ignored, and empty input gives an empty archive.

    The archive is published atomically. Only bundles listed in the index are read, so orphaned
    bundles from failed tasks are ignored.
    """
    records = _build_records(pages, captured_at or datetime.now(UTC), min_revisit_bytes)
    with parent.publish(name) as staging:
        staging_uri = staging.uri()

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, folder = FileSystem.from_uri(staging_uri)
            frames = _group_into_frames(batches, frame_bytes)
            for _, bundle_frames in itertools.groupby(
                frames, lambda frame: frame[0] // bundle_bytes
            ):
                bundle = f"{uuid.uuid4().hex}.warc.zst"
                with file_system.open_output_stream(
                    f"{folder}/{bundle}", None
                ) as stream:
                    writer = FrameWriter(stream, level)
                    for _, rows, sizes in bundle_frames:
                        frame_index = writer.write(b"".join(rows["record"].to_pylist()))
                        yield _index_rows(rows, bundle, frame_index, sizes)
                    writer.finish()

        (staging / "index").write(records.mapInArrow(write_bundles, INDEX_SCHEMA))
    return parent / name


def read_index(archive: Folder) -> DataFrame:
    """Read each record's bundle and frame, and its offset and length in the decompressed frame."""
    return archive.spark.read.schema(INDEX_SCHEMA).parquet((archive / "index").path)


def read_archive(archive: Folder) -> DataFrame:
    """Read and parse all records (see `parse_records`). Each task reads whole bundles."""
    archive_uri = archive.uri()

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(archive_uri)
        for bundle in (
            name for batch in batches for name in batch["bundle"].to_pylist()
        ):
            with file_system.open_input_file(f"{folder}/{bundle}") as stream:
                reader = FrameReader(stream)
                for frame_index in range(len(reader)):
                    yield pa.record_batch(
                        {"record": list(_split_frame(reader.read(frame_index)))}
                    )

    bundles = read_index(archive).select("bundle").distinct()
    bundles = bundles.repartition(max(1, bundles.count()))
    return parse_records(bundles.mapInArrow(read_bundles, "record binary"))


def fetch_records(archive: Folder, lookup_keys: DataFrame) -> DataFrame:
    """Fetch the records matching the ``record_id`` or ``page_id`` values in ``lookup_keys``.

    Only frames containing a match are read, each of them once. Unmatched keys produce no rows.
    """
    archive_uri = archive.uri()

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(archive_uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in itertools.groupby(
            entries, lambda entry: entry["bundle"]
        ):
            with file_system.open_input_file(f"{folder}/{bundle}") as stream:
                reader = FrameReader(stream)
                for frame_index, frame_entries in itertools.groupby(
                    bundle_entries, lambda entry: entry["frame"]
                ):
                    content = reader.read(frame_index)
                    records = [
                        content[e["offset"] : e["offset"] + e["length"]]
                        for e in frame_entries
                    ]
                    yield pa.record_batch({"record": records})

    index = read_index(archive).join(lookup_keys, lookup_keys.columns, "semi")
    index = index.repartitionByRange("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return parse_records(index.mapInArrow(read_frames, "record binary"))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into WARC fields and a payload.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) always describe the full payload. For a
    revisit record, ``payload`` is null and ``refers_to`` is the page id of the original response.
    A response whose payload does not match its digest fails the job.
    """
    warc_header, block = _split_header("record", trailer=len(_BLANK_LINE))
    http_header, body = _split_header("block")
    parsed = records.select(
        warc_header.alias("head"), evaluate_once(block).alias("block")
    ).select(
        evaluate_once(str_to_map("head", lit(_CRLF), lit(": "))).alias("fields"),
        http_header.alias("http"),
        body.alias("body"),
    )
    get_field = col("fields").getItem
    is_response = get_field("WARC-Type") == "response"
    declared_bytes = regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long")
    declared_digest = substring_index(get_field("WARC-Payload-Digest"), ":", -1)
    digest_error = raise_error(
        concat(lit("damaged payload in "), get_field("WARC-Record-ID"))
    )
    return parsed.withColumn("sha1", evaluate_once(sha1("body"))).select(
        get_field("WARC-Record-ID").alias("record_id"),
        get_field("WARC-Type").alias("record_type"),
        get_field("Page-ID").cast("long").alias("page_id"),
        get_field("WARC-Target-URI").alias("url"),
        get_field("WARC-Date").cast("timestamp").alias("captured_at"),
        get_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        when(is_response, length("body"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response & (_base32("sha1") != declared_digest), digest_error)
        .otherwise(declared_digest)
        .alias("payload_digest"),
        when(is_response, col("body")).alias("payload"),
    )


def _build_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Return each page's ``record_id``, ``page_id`` and serialized WARC ``record``."""
    normalized = pages.select(
        col("page_id").cast("long").alias("page_id"),
        _ascii_uri(ifnull("url", lit("about:blank"))).alias("url"),
        ifnull("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", evaluate_once(sha1("payload")))
    normalized = normalized.withColumn(
        "record_id", _record_id("page_id", "url", "sha1")
    )
    originals = (
        normalized.filter(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("sha1")
        .agg(
            F.min(struct("page_id", "url", "record_id")).alias("first"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .select("sha1", "first.*")
        .toDF("sha1", "first_page_id", "first_url", "first_record_id")
    )
    is_revisit = ifnull(col("page_id") > col("first_page_id"), lit(False))
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32("sha1")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first_record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first_url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("first_page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    record = concat(
        _build_header("WARC/1.1", fields), http_header, body, lit(_BLANK_LINE)
    )
    joined = Lookup(originals, ["sha1"]).join(normalized, "left")
    return joined.select("record_id", "page_id", record.alias("record"))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize the non-null fields as a header, including its terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF)).cast("binary")


def _split_header(message_col: str, trailer: int = 0) -> tuple[Column, Column]:
    """Split a message into its ASCII header and its body, dropping the last ``trailer`` bytes."""
    header_end = position(lit(_BLANK_LINE), message_col)
    body_start = header_end + len(_BLANK_LINE)
    body = substring(
        message_col, body_start, length(message_col) - trailer - body_start + 1
    )
    return substring(message_col, 1, header_end - 1).cast("string"), body


def _ascii_uri(url: Column) -> Column:
    """Percent-encode everything except visible ASCII so that the URL cannot corrupt a header."""

    def percent_encode(char: Column) -> Column:
        escaped = regexp_replace(F.hex(char), "(..)", "%$1")
        return when(char.between("!", "~"), char).otherwise(escaped)

    encoded = array_join(transform(split(url, ""), percent_encode), "")
    return when(url.rlike("[^!-~]"), encoded).otherwise(url)


def _record_id(*key_cols: str) -> Column:
    """Build a name-based UUID so that record ids are stable across task retries."""
    digest = md5(concat_ws(" ", *key_cols))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 digest to base32. Every ten hex digits map to eight base32 digits."""
    parts = (
        lpad(conv(substring(sha1_col, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    )
    return translate(concat(*parts), _CONV_DIGITS, _RFC_DIGITS)


def _group_into_frames(
    batches: Iterator[pa.RecordBatch], frame_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Group records into frames, yielding (uncompressed byte offset, records, record sizes)."""
    byte_offset = 0
    for batch in batches:
        sizes = pc.binary_length(batch["record"]).to_numpy().astype(np.int64)
        for frame_slice in runs(sizes, frame_bytes):
            yield byte_offset, batch[frame_slice], sizes[frame_slice]
            byte_offset += sizes[frame_slice].sum()


def _index_rows(
    rows: pa.RecordBatch, bundle: str, frame_index: int, sizes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "record_id": rows["record_id"],
            "page_id": rows["page_id"],
            "bundle": pa.repeat(bundle, len(rows)),
            "frame": pa.repeat(frame_index, len(rows)),
            "offset": sizes_to_offsets(sizes)[:-1],
            "length": sizes,
        }
    )


def _split_frame(content: bytes) -> Iterator[bytes]:
    """Split a frame into records using each record's Content-Length header."""
    start = 0
    while start < len(content):
        block_start = content.index(_BLANK_LINE, start) + len(_BLANK_LINE)
        end = (
            block_start
            + int(_CONTENT_LENGTH.search(content, start, block_start)[1])
            + len(_BLANK_LINE)
        )
        yield content[start:end]
        start = end
