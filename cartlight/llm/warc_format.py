"""Serialize WARC 1.1 records (ISO 28500) and parse them from a byte stream."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa

WARC_MAGIC = "WARC/"
FIELDS_CONTENT_TYPE = "application/warc-fields"
HTTP_CONTENT_TYPE = "application/http"

_BLANK_LINE = b"\r\n\r\n"
_LINE_ENDS = re.compile(rb"[\r\n]*")
_CONTENT_LENGTH = re.compile(rb"\n(?i:content-length):[ \t]*(\d+)")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_FIELD = re.compile(r"\n([^\s:]+):[ \t]*(.*\S|)")

type Fields = list[tuple[str, str]]

_FIELDS_ARROW_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))

# Headers promoted to top-level columns. Unrecognized headers are kept in `other_headers`.
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-date": "date",
    "warc-target-uri": "target_uri",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "declared_digest",
    "content-type": "content_type",
}

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", *_HEADER_TO_COLUMN.values()], pa.string())
    | {
        "concurrent_to": pa.list_(pa.string()),
        "other_headers": _FIELDS_ARROW_TYPE,
        "fields": _FIELDS_ARROW_TYPE,
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def format_fields(fields: Fields) -> bytes:
    """Serialize fields as CRLF-terminated `name: value` lines."""
    return "".join(f"{name}: {value}\r\n" for name, value in fields).encode()


def format_record(headers: Fields, block: bytes) -> bytes:
    """Serialize a complete record, adding its Content-Length header and trailing blank lines."""
    header_bytes = format_fields([*headers, ("Content-Length", str(len(block)))])
    return b"".join(
        [f"{WARC_MAGIC}1.1\r\n".encode(), header_bytes, b"\r\n", block, _BLANK_LINE]
    )


def encode_base32(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def parse_records(file_path: str, chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse one archive into `RECORD_SCHEMA` rows. Chunk boundaries may fall anywhere.

    Records are delimited only by Content-Length, so a payload may itself look like WARC. Raises
    `ValueError`, including the file path, if the archive is malformed or truncated.
    """
    buffer, record_end = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        while buffer and len(buffer) >= record_end:
            del buffer[: _LINE_ENDS.match(buffer).end()]
            if not WARC_MAGIC.encode().startswith(buffer[: len(WARC_MAGIC)]):
                raise ValueError(
                    f"{file_path} has other data where a WARC record should begin"
                )
            if (header_end := buffer.find(_BLANK_LINE)) < 0:
                break
            if not (length_match := _CONTENT_LENGTH.search(buffer, 0, header_end)):
                raise ValueError(
                    f"{file_path} has a WARC record without a Content-Length"
                )
            block_start = header_end + len(_BLANK_LINE)
            record_end = block_start + int(length_match[1])
            if len(buffer) >= record_end:
                headers = _parse_fields(buffer[:header_end])
                yield _record_to_row(
                    file_path, headers, bytes(buffer[block_start:record_end])
                )
                del buffer[:record_end]
                record_end = 0
    if buffer:
        raise ValueError(f"{file_path} ends in the middle of a WARC record")


def _parse_fields(data: bytes | bytearray) -> Fields:
    return _FIELD.findall(_FOLDED_LINE.sub(" ", "\n" + data.decode(errors="replace")))


def _record_to_row(file_path: str, headers: Fields, block: bytes) -> dict:
    row = {"file": file_path, "concurrent_to": [], "other_headers": []}
    for name, value in headers:
        lower_name = name.lower()
        if lower_name in _HEADER_TO_COLUMN:
            row[_HEADER_TO_COLUMN[lower_name]] = value.strip("<>")
        elif lower_name == "warc-concurrent-to":
            row["concurrent_to"].append(value.strip("<>"))
        elif lower_name != "content-length":
            row["other_headers"].append((name, value))
    if "record_id" not in row:
        raise ValueError(f"{file_path} has a WARC record without a WARC-Record-ID")

    content_type = row.get("content_type", "").lower()
    if content_type.startswith(FIELDS_CONTENT_TYPE):
        return row | {"fields": _parse_fields(block)}
    if content_type.startswith(HTTP_CONTENT_TYPE):
        http_head, _, block = block.partition(_BLANK_LINE)
        row["http_head"] = http_head.decode("latin-1")
    if not block and row.get("record_type") in ("request", "revisit"):
        return row
    digest = encode_base32(hashlib.sha1(block).digest())
    return row | {
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": digest,
    }
