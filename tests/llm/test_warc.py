"""Tests that pages round-trip through WARC byte for byte. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from cartlight.llm import queries
from cartlight.llm.warc import (
    assemble_captures,
    metadata_field,
    read_warc,
    resolve_revisits,
)
from cartlight.llm.warc_format import format_record, parse_records
from cartlight.llm.warc_writer import PAGE_ID_FIELD, write_warc
from cartlight.workspace import create_small_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import generate_text, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("keyed_plans")

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nWWARC/WARC/\x00é\U0001f600WARC"
)
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (2, None, None),
    (3, "http://b.example/a b\r\nWARC-Type: x", ""),
    (4, "http://é.example/#top", WARC_LIKE_PAYLOAD * 5000),
    (4, "http://é.example/#top", generate_text(1, 300_000)),
]


def make_warc_record(record_type: str, record_id: str, *concurrent_ids: str) -> bytes:
    link_headers = [
        ("warc-concurrent-to", f"<urn:{linked_id}>") for linked_id in concurrent_ids
    ]
    return format_record(
        [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", f"<urn:{record_id}>"),
            *link_headers,
        ],
        b"x",
    )


def payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.usefixtures("cluster_like")
def test_duplicate_payloads_become_revisits_of_the_max_page_id(spark, tmp_path):
    pages_df = with_conflicting_columns(
        create_small_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)
    )
    pages_df.coalesce(3).write.parquet(f"{tmp_path}/pages.parquet")
    actual_df = queries.archived_pages(spark, str(tmp_path)).drop("target_uri")
    refers_to = [7, None, 7, 7, 3, None, None, None]
    expected = [
        (
            page_id,
            *payload_length_and_digest(html),
            "revisit" if original_id else "response",
            original_id,
            1,
        )
        for (page_id, _, html), original_id in zip(EDGE_CASE_PAGES, refers_to)
    ]
    assert_same_rows(rows(actual_df), expected)


def test_payloads_round_trip_through_standard_warc_files(spark, tmp_path):
    archive_dir = tmp_path / "the archives"
    write_warc(
        create_small_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).coalesce(2),
        str(archive_dir),
        min_revisit_bytes=1,
    )
    captures_df = resolve_revisits(
        assemble_captures(read_warc(spark, str(archive_dir)))
    )
    actual_df = captures_df.select(
        metadata_field(PAGE_ID_FIELD).cast("long"),
        F.coalesce("response.payload", "original.response.payload"),
    )
    assert_same_rows(
        rows(actual_df),
        [(page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES],
    )
    assert captures_df.filter("response.record_type = 'revisit'").count() == 3

    record_ids = []
    for data in (path.read_bytes() for path in archive_dir.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            (record,) = parse_records("member", [decompressor.decompress(data)])
            record_ids.append(record["record_id"])
            data = decompressor.unused_data
    assert len(record_ids) == len(set(record_ids)) == 3 * len(EDGE_CASE_PAGES)


def test_assembles_captures_across_files_and_link_directions(spark, tmp_path):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "asked-first"),
        make_warc_record("metadata", "about-request", "points-back"),
        make_warc_record("response", "b"),
        make_warc_record("request", "orphan", "lost"),
    ]
    gzip_records = [
        make_warc_record("metadata", "about-both", "b", "a"),
        make_warc_record("response", "a", "asked-first"),
        make_warc_record("request", "points-back", "b"),
        make_warc_record("request", "points-back", "b"),
        make_warc_record("resource", "alone"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    id_cols = (f"{field}.record_id" for field in ("response", "requests", "metadata"))
    assert rows(captures_df.select("capture_id", *id_cols).toDF(*"abcd")) == [
        ("urn:a", "urn:a", ["urn:asked-first"], ["urn:about-both"]),
        ("urn:alone", "urn:alone", [], []),
        ("urn:b", "urn:b", ["urn:points-back"], ["urn:about-request"]),
        ("urn:orphan", None, ["urn:orphan"], []),
    ]


def test_resolves_long_link_chains_and_handles_cycles(spark, tmp_path):
    metadata_ids = [f"note-{n:02d}" for n in range(12)]
    chain = [
        make_warc_record("metadata", record_id, previous_id)
        for record_id, previous_id in zip(metadata_ids, ["a", *metadata_ids])
    ]
    cycle = [
        make_warc_record("request", "x", "y"),
        make_warc_record("request", "y", "x"),
    ]
    (tmp_path / "chain.warc").write_bytes(
        b"".join([*chain, *cycle, make_warc_record("response", "a")])
    )
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    assert rows(captures_df.select("capture_id", "metadata.record_id")) == [
        ("urn:a", [f"urn:{record_id}" for record_id in metadata_ids]),
        ("urn:x", []),
        ("urn:y", []),
    ]


def test_deduplicates_captures_repeated_across_archives(spark, tmp_path):
    capture = make_warc_record("response", "a", "asked") + make_warc_record(
        "request", "asked", "a"
    )
    for file_index in range(3):
        (tmp_path / f"{file_index}.warc.gz").write_bytes(
            gzip.compress(capture * 10_000)
        )
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    assert rows(captures_df.select("capture_id", "requests.record_id")) == [
        ("urn:a", ["urn:asked"])
    ]


def test_parser_accepts_any_chunk_boundary_and_rejects_malformed_input():
    data = make_warc_record("response", "a") + make_warc_record("request", "b", "a")
    records = list(parse_records("f", [data]))
    assert len(records) == 2
    assert list(parse_records("f", (bytes([byte]) for byte in data))) == records
    for malformed in (
        data[:-6],
        data + b"junk",
        data.replace(b"Content-Length", b"Size"),
    ):
        with pytest.raises(ValueError, match="broken.warc"):
            list(parse_records("broken.warc", [malformed]))


def test_empty_input_returns_no_captures(spark, tmp_path):
    create_small_df(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
