"""Texts packed into one contiguous byte array, so that tasks can process them with vectorized operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 256 * 1024
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Per-row overhead added to each text's size, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 128


class Spans(NamedTuple):
    """Byte ranges in ``Texts.data``. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(self, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
        """Yield (row slice, chunk) pairs of about ``size`` bytes each, without splitting any text."""
        for rows in split_by_weight(np.diff(self.bounds) + _ROW_BYTES, size):
            offsets = self.bounds[rows.start : rows.stop + 1]
            yield rows, Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(
            self.data + (self.data - np.uint8(65) < 26) * np.uint8(32), self.bounds
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs((self.data != 32) & (self.data - np.uint8(9) > 4))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in eight-byte blocks."""
        blocks = eight_byte_view(self.data)
        lengths = spans.ends - spans.starts

        def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
            return mix64(
                mix64(blocks[positions] << excess_bits) + bytes_left.view(np.uint64)
            )

        hashes = hash_blocks(spans.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        extra_hashes = hash_blocks(
            spans.starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(extra_block_counts)[:-1]
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte of ``data``, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive ``hashes``."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        combined = combined * ODD_MULTIPLIER + hashes[offset : offset + num_windows]
    return mix64(combined)


def in_repeated_window(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of ``width`` words that repeats within the same text."""
    text_ids = offsets_to_segment_ids(offsets)
    ngram_hashes = window_hashes(hashes, width)
    starts = np.flatnonzero(text_ids[: len(ngram_hashes)] == text_ids[width - 1 :])
    keys = ngram_hashes[starts] + text_ids[starts].view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(width)] = True
    return is_covered


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding their last element, is at most ``limit``.

    Empty input produces one empty slice.
    """
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(weights)])
    ]


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)
