"""Read ranges of the stored members of a ZIP archive without extracting it."""

from __future__ import annotations

import struct
from dataclasses import dataclass

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
#: Stand for numbers that only the ZIP64 fields hold.
FULL32, FULL16 = 0xFFFFFFFF, 0xFFFF


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header: int


class ZipStore:
    """``file`` can be read and sought; only the directory is read at once."""

    def __init__(self, file):
        self.file = file
        file.seek(0, 2)
        size = file.tell()
        tail_at = max(0, size - FULL16 - 22)
        tail = self.read(tail_at, size - tail_at)
        end = tail.rfind(END)
        if end < 0:
            raise ValueError("not a ZIP archive")
        count, length, at = struct.unpack_from("<HII", tail, end + 10)
        if FULL16 == count or FULL32 in (length, at):
            place = self.read(tail_at + end - 20, 20)
            if place[:4] != LOCATOR64:
                raise ValueError("the ZIP64 directory is missing")
            record = self.read(struct.unpack_from("<Q", place, 8)[0], 56)
            count, length, at = struct.unpack_from("<QQQ", record, 32)
        self.members = {m.name: m for m in self._entries(self.read(at, length), count)}

    def read(self, at: int, length: int) -> bytes:
        self.file.seek(at)
        return self.file.read(length)

    @staticmethod
    def _entries(directory: bytes, count: int):
        at = 0
        for _ in range(count):
            if directory[at:at + 4] != ENTRY:
                raise ValueError("the ZIP directory is damaged")
            flags, method = struct.unpack_from("<HH", directory, at + 8)
            packed, size, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            header = struct.unpack_from("<I", directory, at + 42)[0]
            title = directory[at + 46:at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
            fields, end = at + 46 + name, at + 46 + name + extra
            while fields + 4 <= end:
                kind, length = struct.unpack_from("<HH", directory, fields)
                if kind == 1:  # 64-bit numbers, only for those that are full
                    wide = iter(struct.unpack_from(f"<{length // 8}Q", directory, fields + 4))
                    size = next(wide) if size == FULL32 else size
                    packed = next(wide) if packed == FULL32 else packed
                    header = next(wide) if header == FULL32 else header
                fields += 4 + length
            yield Member(title, method, size, header)
            at = end + comment

    def start(self, name: str) -> int:
        """Where the bytes of a stored member begin in the archive."""
        member = self.members[name]
        if member.method != 0:
            raise ValueError(f"{name} is compressed; only stored members can be read in ranges")
        head = self.read(member.header, 30)
        if head[:4] != LOCAL:
            raise ValueError(f"{name} has no local header")
        return member.header + 30 + sum(struct.unpack_from("<HH", head, 26))
