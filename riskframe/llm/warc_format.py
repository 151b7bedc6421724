"""Serialisation and parsing of WARC records (ISO 28500)."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
RECORD_START = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14


class WarcRecord(NamedTuple):
    """A parsed record: header values keyed by lowercase header name, and the content block."""

    headers: dict[str, list[str]]
    block: bytes

    def header(self, name: str) -> str | None:
        return self.headers.get(name, [None])[0]


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record as its own gzip member, so readers can start at any record. Null headers are omitted."""
    header_lines = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    )
    header_text = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        b"".join([header_text, BLANK_LINE, block, BLANK_LINE]),
        zlib.Z_BEST_SPEED,
        _GZIP_WBITS,
    )


def parse_records(
    archive: bytes, remaining_parts: Iterable[bytes] = ()
) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive.

    Blocks are delimited by their Content-Length, so they may contain arbitrary bytes. A plain archive may also be
    passed already split on `RECORD_START`, with the first part in `archive` and the others in `remaining_parts`.
    """
    buffer = bytearray()
    headers = None
    content_length = 0
    for chunk in chain(
        _iter_decompressed_chunks(archive),
        (RECORD_START + part for part in remaining_parts),
    ):
        buffer += chunk
        while True:
            if headers is None:
                if (header_end := buffer.find(BLANK_LINE)) < 0:
                    break
                headers = _parse_headers(buffer[:header_end].decode(errors="replace"))
                content_length = int(headers["content-length"][0])
                del buffer[: header_end + len(BLANK_LINE)]
            if len(buffer) < content_length + len(BLANK_LINE):
                break
            if not buffer.startswith(BLANK_LINE, content_length):
                raise ValueError("a record is not as long as it says")
            yield WarcRecord(headers, bytes(buffer[:content_length]))
            del buffer[: content_length + len(BLANK_LINE)]
            headers = None
    if headers or buffer.strip():
        raise ValueError("the last record is cut off")


def _parse_headers(header_text: str) -> dict[str, list[str]]:
    version, *lines = (
        header_text.lstrip().replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    headers: dict[str, list[str]] = {}
    for line in lines:
        name, _, value = line.partition(":")
        headers.setdefault(name.lower(), []).append(value.strip(" \t"))
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", [""])[0].isdecimal()
    ):
        raise ValueError("a record lacks its version or its length")
    return headers


def _iter_decompressed_chunks(archive: bytes) -> Iterator[bytes]:
    chunks = (
        archive[start : start + _CHUNK_BYTES]
        for start in range(0, len(archive), _CHUNK_BYTES)
    )
    if not archive.startswith(_GZIP_MAGIC):
        yield from chunks
        return
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("the last gzip member is cut off")
