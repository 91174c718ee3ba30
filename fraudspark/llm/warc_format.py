"""Serialize and parse WARC 1.1 records (ISO 28500), compressed as one gzip member per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RECORD_TERMINATOR = b"\r\n\r\n"
COMPRESSION_LEVEL = 4
# A gzip member ends with its uncompressed size in little-endian order, so below this size its last byte is zero.
_SHORT_MEMBER_BYTES = 2**24
_GZIP_MAGIC = b"\x1f\x8b"


class Record(NamedTuple):
    """A WARC record: header values keyed by lowercase name, and the content block."""

    headers: dict[str, list[str]]
    block: bytes

    def first(self, name: str) -> str | None:
        """Return the first value of a header, or ``None`` if it is missing."""
        return self.headers.get(name, [None])[0]

    def http_parts(self) -> tuple[bytes | None, bytes]:
        """Split the block into its HTTP head (``None`` for non-HTTP blocks) and raw payload."""
        if (
            not (self.first("content-type") or "")
            .lower()
            .startswith("application/http")
        ):
            return None, self.block
        http_head, *payload = re.split(rb"\r?\n\r?\n", self.block, maxsplit=1)
        return http_head, b"".join(payload)


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as gzip data that ends in a zero byte.

    To guarantee the zero byte, the terminator of a very large record is written as a second gzip member.
    """
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    body = "\r\n".join(lines).encode() + RECORD_TERMINATOR + block
    members = (
        [body + RECORD_TERMINATOR]
        if len(body) + len(RECORD_TERMINATOR) < _SHORT_MEMBER_BYTES
        else [body, RECORD_TERMINATOR]
    )
    return b"".join(
        gzip.compress(member, COMPRESSION_LEVEL, mtime=0) for member in members
    )


def encode_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, as ASCII without spaces or control characters."""
    return quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")


def parse_archive(content: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive. Raises ``ValueError`` on reaching corrupt data."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError(f"Expected a record, found {line[:40]!r}")
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"Broken compression: {error}") from error


def _parse_record(stream: BinaryIO) -> Record:
    headers, values = {}, [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = headers.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    length = headers.get("content-length", [""])[0]
    if not re.fullmatch("[0-9]{1,10}", length):
        raise ValueError(f"Unusable Content-Length {length!r}")
    block = stream.read(int(length))
    if len(block) < int(length):
        raise ValueError(f"A block of {length} bytes ends after {len(block)}")
    return Record(headers, block)
