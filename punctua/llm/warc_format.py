"""Streaming reader and writer for individual WARC 1.1 records, with bounded buffer sizes."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 16 << 20
_WRITE_BYTES = 1 << 20
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative payload length and digest."""

    record_offset: int
    headers: dict[str, str]
    number: int
    data: bytes
    payload_bytes: int
    payload_digest: str
    is_last: bool


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(
    stream: BinaryIO,
    headers: Mapping[str, object],
    block: Sequence[memoryview],
    level: int,
) -> None:
    """Append a record as a separate gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": sum(map(len, block))}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
    for part in (
        _LINE_END.join([b"WARC/1.1", *lines, _LINE_END]),
        *block,
        2 * _LINE_END,
    ):
        for start in range(0, len(part), _WRITE_BYTES):
            stream.write(compressor.compress(part[start : start + _WRITE_BYTES]))
    stream.write(compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of every record in an uncompressed stream.

    An empty payload yields one empty chunk. Header names are lowercased. The payload of an HTTP
    message is its raw, undecoded body.
    """
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        offset = stream.tell() - len(version)
        headers, _ = _read_headers(stream, _MAX_HEADER_BYTES)
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"no WARC record begins at byte {offset}")
        length = int(headers["content-length"])
        if headers.get("content-type", "").lower().startswith("application/http"):
            length -= _read_headers(stream, min(length, _MAX_HEADER_BYTES))[1]

        digest = hashlib.sha1(usedforsecurity=False)
        for index, start in enumerate(range(0, max(length, 1), chunk_bytes)):
            end = min(start + chunk_bytes, length)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise ValueError(f"the record at byte {offset} is cut short")
            digest.update(data)
            yield Chunk(
                offset,
                headers,
                index,
                data,
                end,
                base32(digest.digest()),
                end == length,
            )


def _read_headers(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or ``limit`` bytes, and return them with the byte count."""
    headers, name, bytes_read = {}, "", 0
    while True:
        line = stream.readline(limit - bytes_read)
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return headers, bytes_read
        if text[0] in " \t" and name in headers:
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip()
