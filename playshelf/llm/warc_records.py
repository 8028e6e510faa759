"""Parse and serialise individual WARC 1.1 records."""

import base64
import hashlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24


class Record(NamedTuple):
    """A WARC record: the raw header, its fields keyed by lowercase name, and the content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        return self.header + self.block + _RECORD_END

    def payload(self) -> bytes:
        """Return the body if the block is an HTTP message, otherwise the whole block."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_RECORD_END)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields that are None and adding Content-Length."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, raising ValueError at the first malformed record.

    Record boundaries depend only on Content-Length, so a payload can safely contain WARC-like content.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        header_lines, fields, name = [line], {}, ""
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            header_lines.append(line)
            text = line.decode(errors="replace")
            if name and text[0] in " \t":
                fields[name] += " " + text.strip()
            else:
                name, _, value = text.partition(":")
                fields[name := name.strip().lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError("a record is cut off")
        yield Record(b"".join(header_lines) + line, fields, block)
