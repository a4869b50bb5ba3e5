"""Sequence packing of tokenized documents using the differencing method of Karmarkar and Karp (1982).

Each task packs its own documents in chunks of a few thousand, so balanced input needs no shuffle. A chunk starts with
the fewest training windows that could hold its tokens. Differencing fills them to near-equal lengths, and windows are
added until none exceeds capacity. A document is split only if it is longer than a window or to meet the padding limit.
"""

import heapq
import math
from bisect import insort
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    octet_length,
    spark_partition_id,
    substring,
    transform,
    xxhash64,
)

from tillcast.llm.columns import let
from tillcast.llm.tasks import Batches, map_batches, get_shuffle_partitions
from tillcast.llm.texts import (
    Texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillcast.llm.tokenizing import ENCODING_BYTES, Vocabulary

ID_BYTES = 4

# Target text bytes per task, and the skew factor (largest partition / even share) above which rows are repartitioned.
_TASK_BYTES, _MAX_SHARES = 256 * 1024 * 1024, 4
_BATCH_TOKENS = 2**18
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOW_SCHEMA = f"sequence_id long, ids binary, pieces array<struct<{', '.join(f'{name} long' for name in _PIECE_FIELDS)}>>"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: windows hold ``capacity`` token ids, padded with ``pad_id``. Documents end with ``end_id``.

    If a chunk's window count exceeds the minimum by more than ``max_padding``, its pieces are split and repacked.
    """

    capacity: int
    end_id: int
    pad_id: int = 0
    max_padding: float = 0.02

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity must be positive, and max_padding cannot be negative"
            )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig
) -> DataFrame:
    """Pack ``docs`` into one row per window, with a unique ``sequence_id``, padded ``ids`` and its ``pieces``.

    ``ids`` are little-endian uint32 values. A piece covers ``length`` of its document's ``doc_tokens`` tokens, from
    ``start``, and is stored at ``offset`` in the window. Every token belongs to exactly one piece. A null or empty
    text yields only the end token, a null ``doc_id`` is preserved, and duplicate rows are each packed.
    """
    balanced = _rebalance_if_needed(docs.select(col("doc_id").cast("long"), "text"))
    # Sort deterministically so that a retried task produces the same windows.
    ordered = balanced.sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
    return map_batches(
        ordered,
        partial(_pack_partition, vocabulary=vocabulary, packing=packing),
        _WINDOW_SCHEMA,
    )


def explode_pieces(windows: DataFrame) -> DataFrame:
    """Explode packed ``windows`` into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""

    def with_ids(ids: Column, piece: Column) -> Column:
        return piece.withField(
            "ids",
            substring(ids, piece["offset"] * ID_BYTES + 1, piece["length"] * ID_BYTES),
        )

    pieces = let(
        col("ids"), lambda ids: transform("pieces", lambda piece: with_ids(ids, piece))
    )
    return windows.select("sequence_id", inline(pieces))


def karmarkar_karp_partition(
    lengths: Sequence[int], num_subsets: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Partition items into at most ``num_subsets`` subsets with near-equal sums, as (sum, indices), largest first.

    Each item starts as its own partition. The two partitions with the widest spread between their largest and
    smallest sums are merged, pairing the largest subset of one with the smallest of the other, until one is left.
    A partition stores only its non-empty subsets, with negated sums so that the smallest sort last.
    """
    heap = [
        (-length, item, [(-length, (item,))]) for item, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        smaller, merged = sorted((first, second), key=len)
        # Only these subsets need combining; the rest are paired with an empty subset.
        to_combine = [
            merged.pop() for _ in range(len(merged) + len(smaller) - num_subsets)
        ]
        for load, items in reversed(to_combine):
            other_load, other_items = smaller.pop()
            insort(merged, (load + other_load, items + other_items))
        for subset in smaller:
            insort(merged, subset)
        neg_min_load = merged[-1][0] if len(merged) == num_subsets else 0
        heapq.heappush(heap, (merged[0][0] - neg_min_load, tiebreaker, merged))
    return [(-load, items) for _, _, subsets in heap for load, items in subsets]


def assign_to_windows(lengths: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Return the item indices in each window, adding windows based on the total overflow until all items fit."""
    num_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = karmarkar_karp_partition(lengths, num_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if not overflow:
            return [items for _, items in windows]
        num_windows += max(1, overflow // capacity, num_windows // 500)


def _rebalance_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` only if the partitions are skewed or too small to pack efficiently."""
    partition_sizes = rows.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    num_partitions, total_bytes, max_bytes = (
        value or 0
        for value in partition_sizes.agg(
            count("*"), F.sum("bytes"), F.max("bytes")
        ).first()
    )
    max_partitions = max(1, 2 * total_bytes // ENCODING_BYTES)
    num_tasks = max(
        math.ceil(total_bytes / _TASK_BYTES),
        min(get_shuffle_partitions(rows.sparkSession), max_partitions),
    )
    return (
        rows
        if num_partitions <= max_partitions
        and max_bytes * num_tasks <= _MAX_SHARES * total_bytes
        else rows.repartition(num_tasks)
    )


def _pack_partition(
    batches: Batches, vocabulary: Vocabulary, packing: PackingConfig
) -> Batches:
    sequence_id = TaskContext.get().partitionId() << 32
    windows_per_batch = max(1, _BATCH_TOKENS // packing.capacity)
    for batch in filter(len, batches):
        for rows, chunk in Texts.of(batch["text"]).chunks(ENCODING_BYTES):
            ids, doc_offsets = vocabulary.encode(chunk, packing.end_id)
            pieces, windows = _plan_windows(np.diff(doc_offsets), packing)
            for start in range(0, len(windows), windows_per_batch):
                batch_windows = windows[start : start + windows_per_batch]
                yield _build_window_batch(
                    sequence_id + start,
                    batch_windows,
                    pieces,
                    batch["doc_id"][rows],
                    ids,
                    doc_offsets,
                    packing,
                )
            sequence_id += len(windows)


def _plan_windows(
    doc_tokens: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Return the pieces as (document index, start, length) rows, and the piece indices in each window."""
    capacity = max_length = packing.capacity
    max_windows = math.ceil(doc_tokens.sum() / capacity * (1 + packing.max_padding))
    full_window_tokens = doc_tokens - doc_tokens % capacity
    full_pieces = _split_into_pieces(
        np.zeros_like(doc_tokens), full_window_tokens, capacity
    )
    while True:
        remainders = _split_into_pieces(full_window_tokens, doc_tokens, max_length)
        windows = assign_to_windows(remainders[:, 2].tolist(), capacity) + [
            (len(remainders) + i,) for i in range(len(full_pieces))
        ]
        if len(windows) <= max_windows:
            return np.concatenate([remainders, full_pieces]), windows
        max_length = max(1, int(remainders[:, 2].max()) * 5 // 8)


def _split_into_pieces(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> np.ndarray:
    piece_counts = -((starts - ends) // max_length)
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_starts = starts[doc_index] + max_length * concat_ranges(0, piece_counts)
    return np.column_stack(
        [
            doc_index,
            piece_starts,
            np.minimum(max_length, ends[doc_index] - piece_starts),
        ]
    )


def _build_window_batch(
    first_sequence_id: int,
    windows: list[tuple[int, ...]],
    pieces: np.ndarray,
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    packing: PackingConfig,
) -> pa.RecordBatch:
    doc_index, start, length = pieces[list(chain.from_iterable(map(sorted, windows)))].T
    piece_offsets = lengths_to_offsets([len(items) for items in windows])
    token_offsets = lengths_to_offsets(length)
    window_index = offsets_to_segment_ids(piece_offsets)
    offset = token_offsets[:-1] - token_offsets[piece_offsets[window_index]]
    padded = np.full((len(windows), packing.capacity), packing.pad_id, "<u4")
    padded.ravel()[concat_ranges(window_index * packing.capacity + offset, length)] = (
        ids[concat_ranges(doc_offsets[doc_index] + start, length)]
    )
    fields = [
        doc_ids.take(doc_index),
        start,
        length,
        np.diff(doc_offsets)[doc_index],
        offset,
    ]
    columns = {
        "sequence_id": first_sequence_id + np.arange(len(windows)),
        "ids": pa.array([row.tobytes() for row in padded], pa.binary()),
        "pieces": pa.ListArray.from_arrays(
            piece_offsets, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
        ),
    }
    return pa.record_batch(columns)
