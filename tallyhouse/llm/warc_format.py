"""Serialize WARC records and scan a file's record headers without decoding the payloads.

Each record is written as a gzip member with its size in the ``sl`` extra header field, following crawler convention.
This lets readers seek past records they don't need. Other gzip files and uncompressed files can also be read.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

# A gzip header whose only extra field is ``sl``: magic, flags, mtime, compression level, OS, field sizes and field ID.
_SIZED_HEADER = (
    b"\x1f\x8b\x08\x04" + b"\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_SIZES_STRUCT = struct.Struct("<II")
_PREFIX_BYTES = len(_SIZED_HEADER) + _SIZES_STRUCT.size
_MAX_LINE_BYTES = 16 * 2**20


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a gzip member. Header control characters are percent-encoded to prevent CRLF injection."""
    fields = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    lines = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), field)
        for field in fields
    )
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    compressed = zlib.compress(record, 4, wbits=-zlib.MAX_WBITS) + _SIZES_STRUCT.pack(
        zlib.crc32(record), len(record)
    )
    return (
        _SIZED_HEADER
        + _SIZES_STRUCT.pack(_PREFIX_BYTES + len(compressed), len(record))
        + compressed
    )


def read_records(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, with lowercase names, and a lazy block reader valid only until the next record."""
    while prefix := file.read(_PREFIX_BYTES):
        start = file.seek(-len(prefix), io.SEEK_CUR)
        if prefix[:4] != _SIZED_HEADER[:4] or prefix[10:16] != _SIZED_HEADER[10:]:
            yield from _read_unsized_records(
                gzip.GzipFile(fileobj=file, mode="rb")
                if prefix[:2] == b"\x1f\x8b"
                else file
            )
            return
        member = io.BufferedReader(_GzipMember(file), buffer_size=1024)
        size = _SIZES_STRUCT.unpack_from(prefix, len(_SIZED_HEADER))[0]
        headers = _read_headers(member)
        if headers is None or size <= _PREFIX_BYTES:
            raise ValueError(f"no WARC record at byte {start}")
        yield headers, partial(_read_block, member, headers, whole_member=True)
        _skip_to(file, start + size)


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into head and body, decoding chunked transfer encoding but not content encoding."""
    head, body, *_ = *re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""
    chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", head)
    return head.decode("latin-1"), _decode_chunked_body(body) if chunked else body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it isn't chunked: some crawlers dechunk but keep the header."""
    chunks = []
    offset = 0
    size_pattern = re.compile(rb"([0-9a-fA-F]+)(;[^\r\n]*)?\r\n")
    while match := size_pattern.match(body, offset):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[match.end() : match.end() + size])
        offset = min(match.end() + size + 2, len(body))
    return body


def _read_unsized_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    while (headers := _read_headers(stream)) is not None:
        end = stream.tell() + int(headers["content-length"])
        yield headers, partial(_read_block, stream, headers)
        _skip_to(stream, end)


def _skip_to(stream: BinaryIO, offset: int) -> None:
    if stream.tell() != offset:
        stream.seek(offset - 1)
        if not stream.read(1):
            raise EOFError("the file ends inside a WARC record")


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's headers, or None at EOF. Repeated headers are joined with commas."""
    while (line := _read_line(stream)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    headers, name = {}, None
    while (line := _read_line(stream).decode(errors="replace")).strip():
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            headers[name] = (
                f"{headers[name]}, {value.strip()}"
                if name in headers
                else value.strip()
            )
    if not line or not headers.get("content-length", "").isdecimal():
        raise ValueError("a WARC record's headers are cut off or lack a Content-Length")
    return headers


def _read_line(stream: BinaryIO) -> bytes:
    if len(line := stream.readline(_MAX_LINE_BYTES + 1)) > _MAX_LINE_BYTES:
        raise ValueError(f"a WARC header line is longer than {_MAX_LINE_BYTES} bytes")
    return line


def _read_block(
    stream: BinaryIO, headers: Mapping[str, str], whole_member: bool = False
) -> bytes:
    """Read a record's content block. ``whole_member`` reads to the end of the gzip member to verify its checksum."""
    size = int(headers["content-length"])
    block = stream.read()[:size] if whole_member else stream.read(size)
    if len(block) < size:
        raise EOFError("the file ends inside a WARC record")
    return block


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current offset."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.file.read(4096)
            if not compressed:
                raise EOFError("the file ends inside a gzip member")
            data = self.inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)
