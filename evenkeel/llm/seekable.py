"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can read the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Format constants, and struct layouts for the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream. The file is complete once `finish` has added the seek table."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Compress ``content`` into a new frame and return the frame's index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Provides random access to a file's frames through its seek table."""

    def __init__(self, stream: BinaryIO) -> None:
        footer_start = stream.seek(0, 2) - _FOOTER_BYTES
        stream.seek(max(footer_start, 0))
        footer = stream.read(_FOOTER_BYTES).ljust(_FOOTER_BYTES)
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        stream.seek(footer_start - num_frames * _ENTRY_BYTES)
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = list(
            struct.iter_unpack(_ENTRY, stream.read(num_frames * _ENTRY_BYTES))
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def __len__(self) -> int:
        return len(self._entries)

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame and validate its size and checksum against the seek table."""
        compressed_size, content_size, checksum = self._entries[frame_index]
        self._stream.seek(self._starts[frame_index])
        content = self._decompressor.decompress(
            self._stream.read(compressed_size), content_size
        )
        if (len(content), _checksum(content)) != (content_size, checksum):
            raise ValueError(f"frame {frame_index} does not match the seek table")
        return content
