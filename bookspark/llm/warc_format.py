"""Serialize and parse WARC 1.1 records (ISO 28500), including HTTP messages and field lists."""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import Any

DAMAGED_RECORD_TYPE = "damaged"
FIELDS_CONTENT_TYPE = "application/warc-fields"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def format_fields(fields: Mapping[str, Any]) -> bytes:
    """Serialize fields as ``Name: value`` lines, skipping those whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def compress_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    """Compress a record as a separate gzip member, so that readers can seek to any record."""
    header_bytes = (
        b"WARC/1.1\r\n"
        + format_fields({**headers, "Content-Length": len(block)})
        + b"\r\n"
    )
    return gzip.compress(header_bytes + block + _BLANK_LINE, compresslevel=1, mtime=0)


def parse_records(archive: bytes) -> Iterator[dict[str, Any]]:
    """Yield the records of a plain or gzipped archive, decompressing one at a time.

    A truncated or corrupt archive ends with a ``damaged`` record whose fields contain the error.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not begin with a WARC version")
            headers = _read_fields(stream)
            length = int(dict(headers).get("content-length", "-1"))
            block = stream.read(max(length, 0))
            if len(block) != length:
                raise ValueError(
                    "a record's length is missing or beyond the end of the file"
                )
            yield _build_record(headers, block)
    except (EOFError, OSError, ValueError, zlib.error) as error:
        yield {"record_type": DAMAGED_RECORD_TYPE, "fields": {"reason": str(error)}}


def _read_fields(lines: Iterator[bytes]) -> list[tuple[str, str]]:
    """Read (lowercased name, value) pairs up to a blank line, unfolding continuation lines."""
    fields: list[tuple[str, str]] = []
    for line in lines:
        text = line.decode(errors="replace").strip()
        if not text:
            break
        if line[0] in b" \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {text}")
        else:
            name, _, value = text.partition(":")
            fields.append((name.lower(), value.lstrip()))
    return fields


def _build_record(header_list: list[tuple[str, str]], block: bytes) -> dict[str, Any]:
    headers = dict(header_list)
    content = io.BytesIO(block)
    content_type = headers.get("content-type", "").lower()
    is_http = content_type.startswith("application/http")
    start_line = (
        content.readline().decode(errors="replace").strip() if is_http else None
    )
    fields = (
        _read_fields(content)
        if is_http or content_type.startswith(FIELDS_CONTENT_TYPE)
        else []
    )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_list if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "start_line": start_line,
        "fields": dict(fields),
        "payload": content.read(),
    }
