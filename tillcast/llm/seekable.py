"""Read and write token files in the Zstandard seekable format, which any Zstandard tool can decompress sequentially.

File layout (all integers are little-endian):

1. one independent frame per document, containing its token ids;
2. a skippable frame with the token id width in bytes (u8), followed by the document ids (i64). Documents with a null
   id come first and have no entry;
3. the seek table, a skippable frame with each preceding frame's compressed size, uncompressed size and checksum (u32
   each), followed by a footer with the frame count (u32), a flags byte and a magic number (u32).
"""

import struct
from array import array

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tillcast.llm.texts import lengths_to_offsets

# The format's magic numbers, and the flag indicating that the seek table includes checksums.
_INDEX_FRAME = 0x184D2A50
_SEEK_FRAME = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a token file's seek table is missing or does not match its contents."""


class TokenFileWriter:
    """Appends documents to ``stream``. Documents must be added in id order."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self.documents = self.tokens = 0
        self.doc_ids = array("q")
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table, self._width = bytearray(), 2

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(
            token_ids.dtype.newbyteorder("<"), copy=False
        ).tobytes()
        self._frame(self._compressor.compress(uncompressed), uncompressed)
        self.documents, self.tokens, self._width = (
            self.documents + 1,
            self.tokens + len(token_ids),
            token_ids.itemsize,
        )
        if doc_id is not None:
            self.doc_ids.append(doc_id)

    def finish(self) -> None:
        index = bytes([self._width]) + np.array(self.doc_ids, "<i8").tobytes()
        self._frame(_HEADER.pack(_INDEX_FRAME, len(index)) + index, b"")
        seek_table = self._table + _FOOTER.pack(
            self.documents + 1, _HAS_CHECKSUMS, _SEEKABLE
        )
        self._stream.write(_HEADER.pack(_SEEK_FRAME, len(seek_table)) + seek_table)

    def _frame(self, frame_bytes: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame_bytes)
        self._table += _ENTRY.pack(
            len(frame_bytes), len(uncompressed), _checksum(uncompressed)
        )


class TokenFileReader:
    """Loads the seek table and document index eagerly, and reads document frames on demand."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, footer_start))
            if footer_start >= 0
            else (0, 0, 0)
        )
        table_start = footer_start - num_frames * _ENTRY.size
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE,
        ) or not 0 <= table_start < footer_start:
            raise CorruptFileError("The file does not end in a seek table")
        seek_table = np.frombuffer(
            file.read_at(footer_start - table_start, table_start), "<u4"
        ).reshape(-1, 3)
        self._file = file
        self._offsets = lengths_to_offsets(seek_table[:, 0]).tolist()
        self._checksums = seek_table[:, 2]
        if self._offsets[-1] + _HEADER.size != table_start:
            raise CorruptFileError("The frames do not add up to the size of the file")
        index = self._stored(num_frames - 1)[_HEADER.size :]
        self._id_type = np.dtype(f"<u{index[0]}")
        non_null_ids = np.frombuffer(index, "<i8", offset=1).tolist()
        self.doc_ids = [None] * (num_frames - 1 - len(non_null_ids)) + non_null_ids
        self.token_bounds = lengths_to_offsets(seek_table[:-1, 1] // index[0])

    def ids(self, frame_idx: int) -> np.ndarray:
        try:
            uncompressed = zstandard.decompress(self._stored(frame_idx))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_idx} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._checksums[frame_idx]:
            raise CorruptFileError(f"Frame {frame_idx} does not match its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def _stored(self, frame_idx: int) -> bytes:
        return self._file.read_at(
            self._offsets[frame_idx + 1] - self._offsets[frame_idx],
            self._offsets[frame_idx],
        )


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
