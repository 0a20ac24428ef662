"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes and is stored in a skippable frame, so any Zstandard tool can
decompress the whole file.
"""

from itertools import accumulate
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import pyarrow as pa
import xxhash
import zstandard

# The format's magic numbers, and the flag indicating that entries include a checksum.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

# Seek table layout. Header: magic and size. Entry: compressed size, uncompressed size and checksum.
# Footer: number of frames, flags and magic.
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptBundle(ValueError):
    """Raised when a file fails an integrity check."""


class FrameWriter:
    """Packs records into frames of at most ``frame_bytes``. A larger record gets its own frame."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int) -> None:
        self.n_written = 0
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if uncompressed := self._pending:
            frame = self._compressor.compress(uncompressed)
            self._stream.write(frame)
            self._entries.append(
                pack(_ENTRY, len(frame), len(uncompressed), _checksum(uncompressed))
            )
            self.n_written += len(frame)
            self._pending = bytearray()


class FrameReader:
    """Loads the seek table eagerly and reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file, self._name = file, name
        entries_end = file.size() - calcsize(_FOOTER)
        footer = (
            file.read_at(calcsize(_FOOTER), entries_end)
            if entries_end >= 0
            else bytes(calcsize(_FOOTER))
        )
        self.n_frames, flags, magic = unpack(_FOOTER, footer)
        entries_start = entries_end - self.n_frames * calcsize(_ENTRY)
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or entries_start < calcsize(_HEADER):
            raise CorruptBundle(f"{name} doesn't end in a seek table with checksums")
        self._entries = list(
            iter_unpack(
                _ENTRY, file.read_at(entries_end - entries_start, entries_start)
            )
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )
        if self._starts[-1] != entries_start - calcsize(_HEADER):
            raise CorruptBundle(f"{name} isn't as long as its seek table says")

    def frame(self, index: int) -> bytes:
        """Return a decompressed frame, verifying its size and checksum against the seek table."""
        compressed_size, uncompressed_size, checksum = self._entries[index]
        try:
            uncompressed = zstandard.decompress(
                self._file.read_at(compressed_size, self._starts[index])
            )
        except zstandard.ZstdError as error:
            raise CorruptBundle(f"frame {index} of {self._name} is damaged") from error
        if (len(uncompressed), _checksum(uncompressed)) != (
            uncompressed_size,
            checksum,
        ):
            raise CorruptBundle(f"frame {index} of {self._name} fails its checksum")
        return uncompressed

    def problem(self, index: int) -> str | None:
        """Return the error message if a frame is corrupt, or None if it is valid."""
        try:
            self.frame(index)
        except CorruptBundle as error:
            return str(error)
        return None


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
