"""Read and write ZIP packages whose members are stored uncompressed, by byte ranges.

A reader finds the directory at the package's end, in its 32-bit or its 64-bit (ZIP64) form, and from there the place
of each member's bytes, so that any part of a member can be read without unpacking.  The writer only needs to know
what it has written so far: sizes follow each member, and everything has the 64-bit form.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple, Protocol

STORED, DEFLATED = 0, 8
_END = struct.Struct("<4s4H2IH")
_END_64 = struct.Struct("<4sQ2H2I4Q")
_LOCATOR_64 = struct.Struct("<4sIQI")
_ENTRY = struct.Struct("<4s6H3I5H2I")
_LOCAL = struct.Struct("<4s5H3I2H")
_FULL_16, _FULL_32 = 0xFFFF, 0xFFFFFFFF
_MIDNIGHT = 0, 0x21  # 1 January 1980, the first date that a package can hold


class RangeFile(Protocol):
    def size(self) -> int: ...

    def read_at(self, nbytes: int, offset: int) -> bytes: ...


class Member(NamedTuple):
    """A member's name, method, place of its local header, and sizes as packed and in full."""

    name: str
    method: int
    header: int
    packed: int
    size: int


def read_members(file: RangeFile) -> list[Member]:
    """All members of a package, from its central directory."""
    total = file.size()
    tail_at = max(0, total - _END.size - _FULL_16)
    tail = file.read_at(total - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    while at >= 0 and at + _END.size + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(b"PK\x05\x06", 0, at)
    if at < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    *_, count, length, start, _ = _END.unpack_from(tail, at)
    end_at = tail_at + at
    if _FULL_16 == count or _FULL_32 in (length, start):
        mark, _, at_64, _ = _LOCATOR_64.unpack(file.read_at(_LOCATOR_64.size, end_at - _LOCATOR_64.size))
        if mark == b"PK\x06\x07":
            *_, count, length, start = _END_64.unpack(file.read_at(_END_64.size, at_64))
    directory = file.read_at(length, start)
    members, at = [], 0
    for _ in range(count):
        entry = _ENTRY.unpack_from(directory, at)
        mark, method, packed, size, name_size, extra_size, comment_size = (entry[i] for i in (0, 4, 8, 9, 10, 11, 12))
        if mark != b"PK\x01\x02":
            raise ValueError("damaged ZIP package: its central directory is not where it should be")
        at += _ENTRY.size
        name = directory[at : at + name_size].decode("utf-8", "replace")
        extra = directory[at + name_size : at + name_size + extra_size]
        size, packed, header = _long_values(extra, [size, packed, entry[-1]])
        members.append(Member(name, method, header, packed, size))
        at += name_size + extra_size + comment_size
    return members


def _long_values(extra: bytes, values: list[int]) -> list[int]:
    """``values`` with those that did not fit into 32 bits replaced from the ZIP64 field, where they follow in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            field = extra[at + 4 : at + 4 + size]
            longs = iter(struct.unpack(f"<{len(field) // 8}Q", field[: len(field) // 8 * 8]))
            return [next(longs) if x == _FULL_32 else x for x in values]
        at += 4 + size
    return values


def data_start(file: RangeFile, member: Member) -> int:
    """Where a member's bytes begin: after its local header, whose extra field may differ from the directory's."""
    mark, *_, name_size, extra_size = _LOCAL.unpack(file.read_at(_LOCAL.size, member.header))
    if mark != b"PK\x03\x04":
        raise ValueError(f"damaged ZIP package: {member.name} is not where the directory says")
    return member.header + _LOCAL.size + name_size + extra_size


def read_member(file: RangeFile, member: Member) -> bytes:
    """A small member as a whole, such as an index."""
    data = file.read_at(member.packed, data_start(file, member))
    if member.method == DEFLATED:
        return zlib.decompress(data, -15)
    if member.method != STORED:
        raise ValueError(f"{member.name} is packed by method {member.method}; only 0 and 8 can be read")
    return data


class PackageWriter:
    """The bytes of a package in the order they are written; the caller writes each returned part and the members' data."""

    def __init__(self) -> None:
        self.position = 0
        self.entries: list[bytes] = []

    def begin(self, name: str) -> bytes:
        self.name, self.header, self.crc, self.size = name.encode(), self.position, 0, 0
        head = _LOCAL.pack(b"PK\x03\x04", 45, 8, STORED, *_MIDNIGHT, 0, _FULL_32, _FULL_32, len(self.name), 20)
        head += self.name + struct.pack("<2H2Q", 1, 16, 0, 0)
        self.position += len(head)
        return head

    def add(self, data: bytes) -> None:
        """Count data that the caller writes into the open member."""
        self.crc = zlib.crc32(data, self.crc)
        self.size += len(data)
        self.position += len(data)

    def end(self) -> bytes:
        tail = struct.pack("<4sI2Q", b"PK\x07\x08", self.crc, self.size, self.size)
        self.position += len(tail)
        extra = struct.pack("<2H3Q", 1, 24, self.size, self.size, self.header)
        self.entries.append(_ENTRY.pack(b"PK\x01\x02", 45, 45, 8, STORED, *_MIDNIGHT, self.crc, _FULL_32, _FULL_32,
                                        len(self.name), len(extra), 0, 0, 0, 0, _FULL_32) + self.name + extra)
        return tail

    def close(self, comment_size: int = 0) -> bytes:
        """The directory; ``comment_size`` bytes of any content must follow it."""
        directory, count = b"".join(self.entries), len(self.entries)
        end = _END_64.pack(b"PK\x06\x06", _END_64.size - 12, 45, 45, 0, 0, count, count, len(directory), self.position)
        locator = _LOCATOR_64.pack(b"PK\x06\x07", 0, self.position + len(directory), 1)
        last = _END.pack(b"PK\x05\x06", 0, 0, _FULL_16, _FULL_16, _FULL_32, _FULL_32, comment_size)
        return directory + end + locator + last
