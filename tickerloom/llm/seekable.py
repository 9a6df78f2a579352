"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially; the seek table adds random access to individual frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from tickerloom.llm.storage import CorruptFileError, read_tail

# Magic numbers and checksum flag defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_ENTRY_STRUCT = struct.Struct("<III")
_FOOTER_STRUCT = struct.Struct("<IBI")


def compress_frames(payloads: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Yield one compressed frame per payload, followed by the seek table."""
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    entries = []
    for payload in payloads:
        frame = compressor.compress(payload)
        entries.append(_ENTRY_STRUCT.pack(len(frame), len(payload), _checksum(payload)))
        yield frame
    seek_table = b"".join(
        [*entries, _FOOTER_STRUCT.pack(len(entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)]
    )
    yield struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)) + seek_table


class FrameReader:
    """Reads and decompresses the frames of an open file by index."""

    def __init__(self, file: pa.NativeFile) -> None:
        num_frames, flags, magic = _FOOTER_STRUCT.unpack(
            read_tail(file, _FOOTER_STRUCT.size)
        )
        if (magic, flags) != (_SEEKABLE_MAGIC, _CHECKSUM_FLAG):
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        self._file = file
        self._entries = list(
            _ENTRY_STRUCT.iter_unpack(
                read_tail(file, num_frames * _ENTRY_STRUCT.size, _FOOTER_STRUCT.size)
            )
        )
        self._offsets = np.cumsum(
            [0, *(compressed_size for compressed_size, _, _ in self._entries)]
        )

    def __len__(self) -> int:
        return len(self._entries)

    def __getitem__(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            payload = zstandard.decompress(
                self._file.read_at(compressed_size, self._offsets[index])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {index} cannot be decompressed") from error
        if (len(payload), _checksum(payload)) != (decompressed_size, checksum):
            raise CorruptFileError(f"Frame {index} does not match the seek table")
        return payload


def _checksum(payload: bytes) -> int:
    return xxh64_intdigest(payload) & 0xFFFFFFFF
