"""Tests for WARC archives: round trips, random access and compatibility with other tools."""

import base64
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PySparkException

from evenkeel.llm.warc import (
    fetch_records,
    parse_records,
    read_archive,
    read_index,
    write_archive,
)
from evenkeel.sources.folders import Folder
from evenkeel.sources.tables import create_local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id

SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One mimics a WARC header to verify that records are delimited by length.
BODIES = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"]
BODIES += [f"<p>{n % 30 if n % 3 else 'hot'}</p>" for n in range(90)]
PAGES = [(n, f"https://example.com/{n}", html) for n, html in enumerate(BODIES)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Folder:
    parent = Folder(spark, str(tmp_path_factory.mktemp("web archives")))
    pages = create_local_table(spark, PAGES, SCHEMA).repartition(3)
    crawl_time = datetime(2024, 5, 6, tzinfo=UTC)
    return write_archive(
        pages, parent, "crawl", crawl_time, frame_bytes=2_000, bundle_bytes=10_000
    )


def test_pages_round_trip_and_duplicates_become_revisit_records(archive):
    actual = collect_by_id(read_archive(archive), "page_id")
    first_id_by_payload = {}
    assert len(actual) == len(PAGES)
    for page_id, url, html in PAGES:
        row = actual[page_id]
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.url, row.payload_bytes, row.payload_digest) == (
            url,
            len(payload),
            digest,
        )
        first_id = first_id_by_payload.setdefault(payload, page_id)
        expected = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        assert (row.record_type, row.refers_to, row.payload) == expected


def test_fetches_individual_records_via_index(spark, archive):
    index = read_index(archive)
    assert (
        index.select("bundle").distinct().count() > 3
        and index.filter("offset > 0").count() > 30
    )
    record_ids = index.filter("page_id % 7 = 1").select("record_id")
    record_ids = record_ids.union(
        create_local_table(spark, [("unknown",)], "record_id string")
    )
    expected = read_archive(archive).filter("page_id % 7 = 1")
    assert collect_by_id(
        fetch_records(archive, record_ids), "page_id"
    ) == collect_by_id(expected, "page_id")


def test_standard_zstd_decoder_reads_bundles_and_parser_detects_corruption(
    spark, archive
):
    decoder = zstandard.ZstdDecompressor()
    content = b""
    for bundle in Path(archive.path).glob("*.warc.zst"):
        content += decoder.stream_reader(
            bundle.read_bytes(), read_across_frames=True
        ).read()
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
    assert content.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n") == len(PAGES)
    payload_start = content.index(b"<p>hot</p>\r\n\r\n")
    # Deliberately corrupt the record's payload.
    corrupt_record = (
        content[content.rindex(b"WARC/1.1", 0, payload_start) : payload_start]
        + b"<p>not</p>\r\n\r\n"
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        parse_records(
            create_local_table(spark, [(corrupt_record,)], "record binary")
        ).collect()


def test_ignores_orphaned_bundle_from_failed_task(spark, folder):
    archive = write_archive(
        create_local_table(spark, PAGES[-2:], SCHEMA), folder, "crawl"
    )
    Path(archive.path, "unfinished.warc.zst").write_bytes(b"half a frame")
    assert read_archive(archive).count() == 2


def test_handles_nulls_duplicates_column_collisions_and_min_revisit_bytes(
    spark, folder
):
    rows = [(1, "a b\r\né: x", "long", 0)] * 2 + [
        (None, None, "long", 0),
        (2, "", "long", 0),
    ]
    rows += [(3, "u", "s", 0), (4, "u", "s", 0)]
    pages = create_local_table(spark, rows, f"{SCHEMA}, sha1 int")
    records = read_archive(write_archive(pages, folder, "crawl", min_revisit_bytes=2))
    actual = records.select("page_id", "url", "refers_to").orderBy("page_id").collect()
    assert list(map(tuple, actual)) == [
        (None, "about:blank", None),
        *[(1, "a%20b%0D%0A%C3%A9:%20x", None)] * 2,
        (2, "", 1),
        (3, "u", None),
        (4, "u", None),
    ]


def test_empty_input_produces_empty_archive(spark, folder):
    assert (
        read_archive(
            write_archive(create_local_table(spark, [], SCHEMA), folder, "crawl")
        ).count()
        == 0
    )
