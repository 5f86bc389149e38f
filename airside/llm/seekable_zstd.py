"""The Zstandard seekable format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard decoder can read the file sequentially. Decoders that parse the seek table get random access to frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._frame, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._sink.write(compressed)
            self._entries.append(
                struct.pack(
                    _ENTRY, len(compressed), len(self._frame), _checksum(self._frame)
                )
            )
            self._frame = bytearray()


class SeekableReader:
    """Reads individual frames from a file whose seek table has checksums. Raises ``ValueError`` on corrupt data."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        file_size = source.seek(0, 2)
        footer = self._read(max(file_size - _FOOTER_BYTES, 0), _FOOTER_BYTES).rjust(
            _FOOTER_BYTES
        )
        self.n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_start = file_size - _FOOTER_BYTES - self.n_frames * _ENTRY_BYTES
        if (
            magic != _SEEKABLE_MAGIC
            or flags != _HAS_CHECKSUMS
            or table_start < _HEADER_BYTES
        ):
            raise ValueError("The file does not end in a seek table with checksums")
        self._entries = list(
            struct.iter_unpack(
                _ENTRY, self._read(table_start, self.n_frames * _ENTRY_BYTES)
            )
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def frame(self, index: int) -> bytes:
        """Decompress, verify and return the frame at ``index``."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size), decompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} is damaged") from error
        if len(content) != decompressed_size or _checksum(content) != checksum:
            raise ValueError(f"Frame {index} is damaged")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)
