"""Parsing and serialization of WARC 1.1 records and CDXJ index lines."""

import base64
import hashlib
import json
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_URL_PARTS = re.compile(r"\w+://(?:[^/@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*([^#]*)")


class Record(NamedTuple):
    """A WARC record with its headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes | None, bytes]:
        """Split the block into its HTTP header (None if not an HTTP message) and raw payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        http_header, *payload = _BLANK_LINE.split(self.block, 1)
        return http_header, b"".join(payload)


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ``ValueError`` if malformed or truncated."""
    while first_line := stream.readline():
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"A record cannot start with {first_line[:40]!r}")
        headers, name = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if name and line[0] in " \t":
                headers[name] += f" {line.strip()}"
            else:
                field, _, value = line.partition(":")
                name = field.strip().lower()
                headers[name] = value.strip()
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"The record {headers.get('warc-record-id')} is cut off")
        yield Record(headers, block)


def format_index_line(url: str, timestamp: str, **fields: object) -> str:
    """Format a CDXJ line. Its SURT key reverses the host labels so a site's URLs sort together."""
    key = url.lower()
    if parts := _URL_PARTS.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index(stream: BinaryIO) -> Iterator[tuple[str, int]]:
    """Yield the file name and offset of each record in a CDXJ index."""
    for line in stream:
        if not line.startswith((b"!", b"@")) and (json_start := line.find(b" {")) >= 0:
            fields = json.loads(line[json_start:])
            yield fields["filename"], int(fields["offset"])
