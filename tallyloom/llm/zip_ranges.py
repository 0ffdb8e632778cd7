"""Finding stored members of a ZIP file, and reading parts of them in place.

Only the end of the file, its central directory and the parts asked for are
read.  ZIP64 files and members are supported; compressed or encrypted members
are listed, but have no bytes that could be used in place.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

END = struct.Struct("<4s4H2LH")
END64_LOCATOR = struct.Struct("<4sLQL")
END64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")
LONGEST_COMMENT = 0xFFFF
IN_ZIP64 = 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    stored: bool
    size: int
    header_at: int


def directory_place(source) -> tuple[int, int]:
    """Offset and length of the central directory of an open Arrow file."""
    size = source.size()
    tail_at = max(0, size - END.size - LONGEST_COMMENT - END64_LOCATOR.size)
    tail = source.read_at(size - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    while at >= 0:
        if at + END.size <= len(tail):
            *_, length, offset, comment = END.unpack_from(tail, at)
            if at + END.size + comment == len(tail):
                break
        at = tail.rfind(b"PK\x05\x06", 0, at)
    else:
        raise ValueError("not a ZIP file: no end of central directory")
    if at >= END64_LOCATOR.size:
        magic, _, end64_at, _ = END64_LOCATOR.unpack_from(tail, at - END64_LOCATOR.size)
        if magic == b"PK\x06\x07":
            *_, length, offset = END64.unpack(source.read_at(END64.size, end64_at))
    return offset, length


def members(source) -> list[Member]:
    """All members listed in the central directory."""
    offset, length = directory_place(source)
    directory, found, at = source.read_at(length, offset), [], 0
    while at < length:
        magic, _, _, flags, method, _, _, _, packed, size, n_name, n_extra, n_comment, _, _, _, header_at = (
            ENTRY.unpack_from(directory, at)
        )
        if magic != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        at += ENTRY.size
        name = directory[at : at + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + n_name : at + n_name + n_extra]
        at += n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # the 64-bit values, in this order, of the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                size = next(wide) if size == IN_ZIP64 else size
                packed = next(wide) if packed == IN_ZIP64 else packed
                header_at = next(wide) if header_at == IN_ZIP64 else header_at
            extra = extra[4 + n :]
        found.append(Member(name, method == 0 and not flags & 1, size, header_at))
    return found


def data_offset(source, member: Member) -> int:
    """Where the bytes of a stored member begin in the file."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed or encrypted; it can't be read in place")
    magic, *_, n_name, n_extra = LOCAL.unpack(source.read_at(LOCAL.size, member.header_at))
    if magic != b"PK\x03\x04":
        raise ValueError(f"no member at the place given for {member.name}")
    return member.header_at + LOCAL.size + n_name + n_extra
