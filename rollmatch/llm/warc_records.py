"""Serialization and streaming parsing of WARC 1.1 records (ISO 28500), for use on executors."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from rollmatch.in_task import register_pickle_by_value

register_pickle_by_value(__name__)

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
MAX_HEADER_BYTES = 1 << 24

_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a stream is truncated or does not contain valid WARC records."""


class WarcRecord(NamedTuple):
    """A record's raw ``head`` and ``block`` bytes, and its header fields by lower-case name."""

    head: bytes
    block: bytes
    fields: Mapping[str, str]

    @property
    def content(self) -> bytes:
        return b"".join([self.head, self.block, _HEADER_TERMINATOR])

    @property
    def payload(self) -> bytes:
        """The block, without the status line and headers if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting any ``fields`` whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            _HEADER_TERMINATOR,
            block,
            _HEADER_TERMINATOR,
        ]
    )


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    return encode_base32(hashlib.sha1(payload).digest())


def _parse_header(header: bytes) -> dict[str, str]:
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:-2]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the closing blank line. Return ``b""`` at EOF."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        header += (line := stream.readline(MAX_HEADER_BYTES))
        if not line or len(header) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header does not end")
    return bytes(header)


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a block in chunks, so that a corrupt Content-Length cannot over-allocate memory."""
    if not (content_length.isascii() and content_length.isdigit()):
        raise CorruptArchiveError("a record has no valid Content-Length")
    chunks, remaining = [], int(content_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("a record is shorter than its Content-Length")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a decompressed stream, holding one in memory at a time."""
    while header := _read_header(stream):
        fields = _parse_header(header)
        yield WarcRecord(
            header, _read_block(stream, fields.get("content-length", "")), fields
        )
        if stream.read(1) not in (b"\r", b"\n"):
            raise CorruptArchiveError("a record is not closed by an empty line")
