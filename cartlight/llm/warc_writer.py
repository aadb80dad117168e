"""Write web pages to WARC files, deduplicating identical payloads with revisit records."""

import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.llm.corpus import sanitize_text
from cartlight.llm.warc_format import (
    FIELDS_CONTENT_TYPE,
    HTTP_CONTENT_TYPE,
    encode_base32,
    format_fields,
    format_record,
)
from cartlight.llm.workers import map_batches, slice_texts
from cartlight.operators.joins import adaptive_lookup_join
from cartlight.sources.filesystem import FileSystem

PAGE_ID_FIELD = "page-id"
DEFAULT_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_TYPES = ("response", "revisit", "request", "metadata")
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_CAPTURES_PER_BATCH = 256

# Smaller records are stored uncompressed: they are mostly ids, so deflate is slow and saves little.
_MIN_DEFLATE_BYTES = 512


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write each row's `html` as a capture of its `url` to `.warc.gz` files in a new directory.

    A capture consists of a response or revisit record, plus a request and a metadata record linked
    to it by WARC-Concurrent-To. The metadata record holds the `page_id`. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the largest `page_id` is written as the response and
    the rest as revisits. Ties are broken by the larger URL, then arbitrarily among duplicate rows;
    nulls sort lowest.

    Null `html` is written as an empty payload, and a null URL as `DEFAULT_URL`. Characters that are
    invalid in a URI are percent-encoded. Other columns are ignored. Empty input writes no records.
    """
    payload = sanitize_text("html").cast("binary")
    payloads_df = pages.select(
        F.struct(F.col("page_id").cast("long"), F.col("url").cast("string")).cast(
            "struct<id: long, url: string>"
        ),
        F.unhex(F.sha1(payload)),
        F.length(payload),
        payload,
    ).toDF("page", "digest", "size", "payload")
    originals_df = (
        payloads_df.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    joined_df = adaptive_lookup_join(
        payloads_df, originals_df.drop("pages"), ["digest"], "left"
    )

    # Count duplicate rows so that each copy gets its own record ids. Revisits need no payload.
    duplicates_df = (
        joined_df.filter(F.col("original").isNotNull())
        .withColumn(
            "payload", F.when(F.col("page") == F.col("original"), F.col("payload"))
        )
        .groupBy(*joined_df.columns)
        .count()
    )
    unique_df = joined_df.filter(F.col("original").isNull()).withColumn(
        "count", F.lit(1).cast("long")
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    compressed_df = map_batches(
        unique_df.union(duplicates_df),
        partial(_compress_captures, date),
        "members binary",
    )
    # Spark's text sink commits files safely on any storage and writes bytes unchanged, but appends
    # a separator to each row. Strip each capture's trailing zero byte and let `lineSep` restore it.
    trimmed_members = F.substring("members", 1, F.length("members") - 1)
    compressed_df.select(trimmed_members.cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )

    fs = FileSystem(pages.sparkSession)
    for part_file in fs.children(output_dir):
        fs.rename(part_file, f"{part_file.removesuffix('.txt')}.warc.gz")


def _compress_captures(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per capture, with one gzip member per record so readers can seek to any record.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is zero
    for the short metadata record, so every row ends with a zero byte.
    """
    captures = (
        b"".join(map(_gzip, _format_capture_records(row, copy_index, date)))
        for batch in batches
        for row_slice in slice_texts(batch["payload"])
        for row in batch[row_slice].to_pylist()
        for copy_index in range(row["count"])
    )
    for members in batched(captures, _CAPTURES_PER_BATCH):
        yield pa.record_batch({"members": pa.array(members, pa.binary())})


def _gzip(record: bytes) -> bytes:
    level = (
        zlib.Z_BEST_SPEED
        if len(record) >= _MIN_DEFLATE_BYTES
        else zlib.Z_NO_COMPRESSION
    )
    return zlib.compress(record, level, 16 + zlib.MAX_WBITS)


def _format_capture_records(row: dict, copy_index: int, date: str) -> Iterator[bytes]:
    page = row["page"]
    original = row["original"]
    uri = _get_target_uri(row["page"])
    capture_type = (
        "response"
        if original is None or (page == original and copy_index == 0)
        else "revisit"
    )
    record_ids = _derive_record_ids(page, row["digest"], copy_index)
    concurrent_header = ("WARC-Concurrent-To", record_ids[capture_type])

    def build_record(
        record_type: str,
        content_type: str,
        block: bytes,
        *extra_headers: tuple[str, str],
    ) -> bytes:
        base_headers = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_ids[record_type]),
            ("WARC-Date", date),
        ]
        return format_record(
            [
                *base_headers,
                ("WARC-Target-URI", uri),
                *extra_headers,
                ("Content-Type", content_type),
            ],
            block,
        )

    http_headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", row["size"]),
    ]
    http_head = b"HTTP/1.1 200 OK\r\n" + format_fields(http_headers) + b"\r\n"
    digest_header = ("WARC-Payload-Digest", f"sha1:{encode_base32(row['digest'])}")
    if capture_type == "response":
        yield build_record(
            "response",
            f"{HTTP_CONTENT_TYPE}; msgtype=response",
            http_head + row["payload"],
            digest_header,
        )
    else:
        revisit_headers = (
            ("WARC-Profile", _REVISIT_PROFILE),
            (
                "WARC-Refers-To",
                _derive_record_ids(original, row["digest"], 0)["response"],
            ),
            ("WARC-Refers-To-Target-URI", _get_target_uri(original)),
            ("WARC-Refers-To-Date", date),
        )
        yield build_record(
            "revisit",
            f"{HTTP_CONTENT_TYPE}; msgtype=response",
            http_head,
            digest_header,
            *revisit_headers,
        )

    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_record(
        "request", f"{HTTP_CONTENT_TYPE}; msgtype=request", request, concurrent_header
    )
    fields = [] if page["id"] is None else [(PAGE_ID_FIELD, page["id"])]
    yield build_record(
        "metadata", FIELDS_CONTENT_TYPE, format_fields(fields), concurrent_header
    )


def _get_target_uri(page: dict) -> str:
    return quote(page["url"] or DEFAULT_URL, safe=_URI_SAFE_CHARS)


def _derive_record_ids(page: dict, digest: bytes, copy_index: int) -> dict[str, str]:
    """Return a version 8 UUID for each record type, differing only in the last digit.

    The ids are deterministic, so a revisit can reference its response and retries are idempotent.
    """
    hex_hash = hashlib.sha256(
        repr((page["id"], page["url"], copy_index)).encode() + digest
    ).hexdigest()
    uuid_prefix = f"{hex_hash[:8]}-{hex_hash[8:12]}-8{hex_hash[12:15]}-8{hex_hash[15:18]}-{hex_hash[18:29]}"
    return {
        record_type: f"<urn:uuid:{uuid_prefix}{digit}>"
        for digit, record_type in enumerate(_RECORD_TYPES)
    }
