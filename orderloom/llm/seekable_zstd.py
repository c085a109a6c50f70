"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is stored in a skippable frame, so standard Zstandard tools can read these files.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from orderloom.errors import BadDataError

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. A record never spans frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append ``record`` and return its frame index and offset in the uncompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._file.write(compressed)
        self._entries.append(_ENTRY.pack(len(compressed), len(self._frame)))
        self._frame = bytearray()


class SeekableReader:
    """Provides random access to the frames of a file written by :class:`SeekableWriter`."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - _FOOTER.size
        footer = (
            self._read(table_end, _FOOTER.size)
            if table_end > 0
            else bytes(_FOOTER.size)
        )
        n_frames, descriptor, magic = _FOOTER.unpack(footer)
        table_size = n_frames * _ENTRY.size
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC) or table_size > table_end:
            raise BadDataError(
                "The file does not end in a seek table; it may be cut off."
            )
        entries = _ENTRY.iter_unpack(self._read(table_end - table_size, table_size))
        self._starts = list(
            accumulate((frame_size for frame_size, _ in entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)
