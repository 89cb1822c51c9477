"""Locating and parsing WARC records in a byte range, uncompressed or gzipped per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
LENGTH_LINE = re.compile(rb"\n(?i:Content-Length):[ \t]*(\d{1,18})[ \t]*\r")
HTTP_TYPE_LINE = re.compile(rb"\n(?i:Content-Type:[ \t]*application/http)")
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = zlib.MAX_WBITS | 16
READ_BYTES = 16 * 1024


def _find_match_offsets(pattern: bytes | re.Pattern, data: bytes) -> np.ndarray:
    return np.fromiter(
        (match.start() for match in re.finditer(pattern, data)), np.int64
    )


def _find_plain_candidates(file: pa.NativeFile, start: int, end: int) -> np.ndarray:
    data = file.read_at(end - start + READ_BYTES, start)
    # Extend the buffer until every header that starts in the range is complete.
    while start + len(data) < file.size():
        partial_header = VERSION_LINE.search(data, max(data.rfind(BLANK_LINE), 0))
        if not partial_header or partial_header.start() >= end - start:
            break
        data += file.read_at(len(data), start + len(data))
    offsets = _find_match_offsets(VERSION_LINE, data)
    offsets = offsets[offsets < end - start]
    blank_offsets = np.append(_find_match_offsets(BLANK_LINE, data), len(data))
    length_fields = [
        (match.start(), int(match[1])) for match in LENGTH_LINE.finditer(data)
    ]
    field_offsets, content_lengths = np.array([*length_fields, (len(data), 0)]).T
    header_ends = blank_offsets[np.searchsorted(blank_offsets, offsets)]
    field_indices = np.searchsorted(field_offsets, offsets)
    successors = header_ends + content_lengths[field_indices] + 2 * len(BLANK_LINE)
    is_complete = (field_offsets[field_indices] < header_ends) & (
        start + successors <= file.size()
    )
    return start + np.column_stack([offsets, successors])[is_complete]


def _find_gzip_member_end(
    file: pa.NativeFile, offset: int, buffer: memoryview
) -> int | None:
    """Return the end of the gzip member at ``offset``, or None if invalid or not a WARC record."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    prefix = b""
    n_read = 0
    while not decompressor.eof:
        chunk = buffer[n_read : n_read + READ_BYTES] or file.read_at(
            READ_BYTES, offset + n_read
        )
        if not chunk:
            return None
        try:
            prefix = (prefix + decompressor.decompress(chunk))[:16]
        except zlib.error:
            return None
        n_read += len(chunk)
    return (
        offset + n_read - len(decompressor.unused_data)
        if VERSION_LINE.match(prefix)
        else None
    )


def _find_gzip_candidates(file: pa.NativeFile, start: int, end: int) -> np.ndarray:
    data = file.read_at(end - start + len(GZIP_MAGIC) - 1, start)
    candidates = []
    for offset in _find_match_offsets(GZIP_MAGIC, data).tolist():
        if successor := _find_gzip_member_end(
            file, start + offset, memoryview(data)[offset:]
        ):
            candidates.append((start + offset, successor))
    return np.array(candidates, np.int64).reshape(-1, 2)


def find_candidates(file: pa.NativeFile, start: int, end: int) -> np.ndarray:
    """Return an (offset, successor) row for each candidate record starting in ``[start, end)``.

    The successor is the offset at which the next record would start. Candidates include records
    embedded in another record's payload.
    """
    is_gzip = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
    return (_find_gzip_candidates if is_gzip else _find_plain_candidates)(
        file, start, end
    )


def parse_records(data: bytes) -> Iterator[tuple[str, str | None, bytes]]:
    """Yield the WARC header, HTTP header and payload of each record.

    ``data`` must start and end on record boundaries.
    """
    stream = io.BytesIO(gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data)
    while header := stream.readline():
        while (line := stream.readline()) not in (b"\r\n", b""):
            header += line
        http_header = None
        payload = stream.read(int(LENGTH_LINE.search(header)[1]))
        if HTTP_TYPE_LINE.search(header):
            raw_http_header, _, payload = payload.partition(BLANK_LINE)
            http_header = raw_http_header.decode("latin-1")
        yield header.decode(errors="replace"), http_header, payload
        stream.read(len(BLANK_LINE))
