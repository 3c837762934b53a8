"""Find the gzip members that start in a byte range of a file, without reading from its start."""

import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 14

# Deflate stores incompressible data verbatim, in blocks of at most this size. An archive nested in
# a payload can therefore look like valid members, but never as a contiguous chain longer than this.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when an expected gzip member is missing, truncated or corrupt."""


class GzipMember(NamedTuple):
    offset: int
    end: int
    content: bytes


class CorruptRange(NamedTuple):
    """An unreadable byte range that extends to the next member or the end of the file."""

    offset: int


class GzipMemberScanner:
    """Reads a file of gzip members whose contents all start with ``signature``."""

    def __init__(self, file: pa.NativeFile, signature: bytes):
        self._file = file
        self._size = file.size()
        self._signature = signature
        self._buffer_at, self._buffer = 0, b""

    def owned(
        self, start: int, end: int, salvage: bool = False
    ) -> Iterator[GzipMember | CorruptRange]:
        """Yield the members that start in ``[start, end)``; the last may extend past ``end``.

        Splits that partition a file together yield each member exactly once. No split can begin at
        a member shortly before corrupt data, so the preceding split reads through those members.
        It then raises :class:`CorruptArchiveError` or, with ``salvage``, yields a
        :class:`CorruptRange` and searches for the next member.
        """
        offset = self._first_member(start, end) if start else 0
        end = min(end, self._size)
        while offset is not None and (offset < end or not self._begins_chain(offset)):
            try:
                member = self._member_at(offset)
            except CorruptArchiveError:
                if not salvage:
                    raise
                yield CorruptRange(offset)
                offset = self._first_member(offset + 1, end)
            else:
                yield member
                offset = member.end

    def _first_member(self, start: int, end: int) -> int | None:
        for position in range(start, min(end, self._size), _FEED_BYTES):
            data = self._read(
                position, min(_FEED_BYTES, end - position) + len(GZIP_MAGIC) - 1
            )
            magic_index = data.find(GZIP_MAGIC)
            while magic_index >= 0:
                if self._begins_chain(position + magic_index):
                    return position + magic_index
                magic_index = data.find(GZIP_MAGIC, magic_index + 1)
        return None

    def _begins_chain(self, offset: int) -> bool:
        min_chain_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        with suppress(CorruptArchiveError):
            while offset < min_chain_end:
                offset = self._member_at(offset).end
        return offset >= min_chain_end

    def _member_at(self, offset: int) -> GzipMember:
        """Decompress the member at ``offset``, validating its header, signature and checksum."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = offset
        while not decompressor.eof and self._signature.startswith(
            content[: len(self._signature)]
        ):
            data = self._read(position, _FEED_BYTES)
            if not data:
                raise CorruptArchiveError(f"the member at byte {offset} is cut short")
            try:
                content += decompressor.decompress(data)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no valid member at byte {offset}: {error}"
                ) from error
            position += len(data)
        if not content.startswith(self._signature):
            raise CorruptArchiveError(f"the member at byte {offset} holds no record")
        return GzipMember(
            offset, position - len(decompressor.unused_data), bytes(content)
        )

    def _read(self, position: int, count: int) -> bytes:
        count = min(count, self._size - position)
        if (
            not self._buffer_at
            <= position
            <= self._buffer_at + len(self._buffer) - count
        ):
            size = min(_READ_BYTES, self._size - position)
            self._buffer_at, self._buffer = position, self._file.read_at(size, position)
        return self._buffer[
            position - self._buffer_at : position - self._buffer_at + count
        ]
