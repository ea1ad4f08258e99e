"""Locate ZIP members from the central directory using a few range reads."""

import io
import struct
import zlib
from typing import BinaryIO, NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


# Signature and struct format of each ZIP record type. Unused fields are skipped.
_END = _RecordLayout(b"PK\5\6", "<10xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\6\7", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\6\6", "<32xQQQ")
_ENTRY = _RecordLayout(b"PK\1\2", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\3\4", "<26xHH")

_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_ZIP64_EXTRA, _SEE_ZIP64 = 0x1, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_READ_AHEAD_BYTES = 1 << 20


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    header_offset: int
    stored_size: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members of a ZIP or ZIP64 file. Raise ``ValueError`` if corrupt or encrypted."""
    count, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(count):
        flags, method, stored_size, raw_size, *lengths, header_offset = _unpack(
            _ENTRY, directory, pos
        )
        name_pos = pos + _ENTRY.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG or method not in (STORED, DEFLATED):
            raise ValueError(f"{name} is encrypted, or neither stored nor deflated")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, stored_size, header_offset = _resolve_zip64_values(
            [raw_size, stored_size, header_offset], extra
        )
        members.append(Member(name, method, header_offset, stored_size))
    return members


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Its local header and directory entry can differ in length."""
    size = _LOCAL_HEADER.size
    lengths = _unpack(_LOCAL_HEADER, file.read_at(size, member.header_offset), 0)
    return member.header_offset + size + sum(lengths)


def open_range(
    file: pa.NativeFile, start: int, size: int, method: int = STORED
) -> BinaryIO:
    """Open a byte range of the file as a stream, decompressing on read if it is deflated."""
    stream = file.get_stream(start, size)
    return io.BufferedReader(
        _Inflater(stream) if method == DEFLATED else stream, _READ_AHEAD_BYTES
    )


class _Inflater(io.RawIOBase):
    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._state = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._state.eof:
            pending = self._state.unconsumed_tail or self._source.read(
                _READ_AHEAD_BYTES
            )
            data = self._state.decompress(pending, len(buffer))
            if not (pending or data or self._state.eof):
                raise ValueError("A deflated member is cut off")
        buffer[: len(data)] = data
        return len(data)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(0, len(tail) - _END.size + len(_END.signature))
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        *directory, comment_size = _unpack(_END, tail, pos)
        # The signature can also appear in a comment. The real record and its comment end at EOF.
        if pos + _END.size + comment_size != len(tail):
            continue
        locator_pos = pos - _ZIP64_LOCATOR.size
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
            (offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_pos)
            return _unpack(_ZIP64_END, file.read_at(_ZIP64_END.size, offset), 0)
        return tuple(directory)
    raise ValueError(
        "There is no end of a central directory: not a ZIP file, or cut off"
    )


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    while _SEE_ZIP64 in values and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def _unpack(layout: _RecordLayout, data: bytes, offset: int) -> tuple:
    if not data.startswith(layout.signature, offset) or offset + layout.size > len(
        data
    ):
        raise ValueError(f"A ZIP record {layout.signature!r} is missing or cut off")
    return struct.unpack_from(layout.fields, data, offset)
