"""The Zstandard seekable format: independent frames followed by a seek table of their sizes in a skippable frame.

Any Zstandard decoder can read such a file sequentially. The seek table allows random access to individual frames.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from reelwise.llm.words import lengths_to_offsets

# Magic numbers and layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER_FORMAT = "<IBI"
CHECKSUM_FLAG = 0x80


class BundleWriter:
    """Groups records into frames of about `frame_bytes`. A record never spans two frames."""

    def __init__(self, frame_bytes: int, level: int = 3):
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.compressed = bytearray()
        self.pending = bytearray()
        self.frame_sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        location = len(self.frame_sizes), len(self.pending)
        self.pending += record
        if len(self.pending) >= self.frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytearray:
        """Flush pending records, append the seek table and return the complete file contents."""
        if self.pending:
            self._close_frame()
        entries = np.array(self.frame_sizes, "<u4").tobytes()
        seek_table = entries + struct.pack(
            FOOTER_FORMAT, len(self.frame_sizes), 0, SEEKABLE_MAGIC
        )
        self.compressed += (
            struct.pack("<II", SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self.compressed

    def _close_frame(self) -> None:
        frame = self.compressor.compress(self.pending)
        self.frame_sizes.append((len(frame), len(self.pending)))
        self.compressed += frame
        self.pending.clear()


class BundleReader:
    """Reads individual frames of a file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(FOOTER_FORMAT)
        footer_start = max(0, file.size() - footer_bytes)
        n_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, file.read_at(footer_bytes, footer_start).ljust(footer_bytes)
        )
        if magic != SEEKABLE_MAGIC:
            raise ValueError(
                "The file does not end in a seek table. It is cut off or not a seekable bundle."
            )
        n_fields = 3 if flags & CHECKSUM_FLAG else 2
        table_bytes = 4 * n_fields * n_frames
        entries = np.frombuffer(
            file.read_at(table_bytes, footer_start - table_bytes), "<u4"
        )
        self.frame_starts = lengths_to_offsets(entries[::n_fields]).tolist()

    def frame(self, frame_index: int) -> bytes:
        """Decompress one frame, verifying its checksum."""
        start, end = self.frame_starts[frame_index : frame_index + 2]
        return self.decompressor.decompress(self.file.read_at(end - start, start))
