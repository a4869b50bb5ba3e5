"""Partition a corpus into small groups of passages so that identical windows always share a group.

A window's minimizer is the minimum hash over its k-grams, where k is about half the window length. Identical
windows have the same minimizer, and adjacent windows usually do too. If a minimizer appears in only one document,
its windows cannot occur in any other, so most text is pruned without being shuffled. Hash collisions only produce
extra candidates.

Windows with a rare minimizer are grouped by the location of that minimizer's first occurrence, so a duplicated
passage stays contiguous and is grouped with its original. Each common minimizer gets its own group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.columns import total_text_bytes
from tillcast.llm.tasks import Batches, map_batches, get_shuffle_partitions
from tillcast.llm.texts import (
    ODD_MULTIPLIER,
    Texts,
    lengths_to_offsets,
    eight_byte_view,
    find_run_offsets,
    mix64,
    concat_ranges,
)

# Maximum occurrence count for a rare minimizer, and the size in bytes of the text blocks used to group rare ones.
_RARE, _STRETCH = 32, 2048

# Bytes of input text per minimizer bucket, and the number of occurrences a task buffers before flushing.
_BUCKET_BYTES, _HELD = 8 * 1024 * 1024, 1_000_000

# An occurrence is a run of `windows` consecutive windows that share a minimizer, beginning at byte offset `start`.
# `hot` is set if the minimizer is already known to be common.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("hash", "<u4"),
        ("start", "<i4"),
        ("windows", "<i2"),
        ("hot", "<i2"),
    ]
)
_REGION_SCHEMA = (
    "doc_id long, variant int, start int, windows int, group long, common boolean"
)


def find_candidate_regions(docs: DataFrame, length: int) -> DataFrame:
    """Find the regions whose ``length``-byte windows may occur in more than one document.

    ``docs`` must have a non-null ``doc_id``, a ``text``, and a ``variant`` that distinguishes texts with the same id.
    Each output row covers ``windows`` consecutive windows beginning at byte offset ``start``, and gives their
    ``group`` and whether their minimizer is ``common``.
    """
    buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        total_text_bytes(docs) // _BUCKET_BYTES,
    )
    bucketed = map_batches(
        docs,
        partial(_bucket_occurrences, length=length, buckets=buckets),
        "bucket int, packed binary",
    )
    regions = bucketed.groupBy("bucket").applyInArrow(
        _group_shared_minimizers, _REGION_SCHEMA
    )
    sorted_regions = regions.repartition("doc_id").sortWithinPartitions(
        "doc_id", "variant", "start"
    )
    return map_batches(sorted_regions, _merge_adjacent_regions, _REGION_SCHEMA)


def _find_occurrences(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Return (text index, start offset, window count, minimizer) for each run of windows sharing a minimizer."""
    window_counts = np.maximum(np.diff(texts.bounds) - length + 1, 0)
    n_windows = len(texts.data) - length + 1
    if not window_counts.any():
        return *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64)
    chunk_starts = range(0, n_windows, 2**15)
    minima = np.concatenate(
        [
            _window_minima(texts.data[i : i + 2**15 + length - 1], length)
            for i in chunk_starts
        ]
    )

    # Also split runs at text and block boundaries. The latter caps the run length when a text repeats a single byte.
    is_boundary = np.ones(n_windows + 1, bool)
    is_boundary[1:-1] = minima[1:] != minima[:-1]
    block_counts = -(-window_counts // _STRETCH)
    is_boundary[
        np.repeat(texts.bounds[:-1], block_counts)
        + _STRETCH * concat_ranges(0, block_counts)
    ] = True
    is_boundary[(texts.bounds[:-1] + window_counts)[window_counts > 0]] = True
    offsets = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(texts.bounds, offsets[:-1], "right") - 1
    start = offsets[:-1] - texts.bounds[text_idx]
    valid_idx = np.flatnonzero(start < window_counts[text_idx])
    return (
        text_idx[valid_idx],
        start[valid_idx],
        np.diff(offsets)[valid_idx],
        mix64(minima[offsets[valid_idx]]),
    )


def _window_minima(data: np.ndarray, length: int) -> np.ndarray:
    gram_size = min(length, 8 * max(1, length // 16))
    packed_bytes = eight_byte_view(data) << np.uint64(8 * max(0, 8 - gram_size))
    hashes = np.zeros(len(data) - gram_size + 1, np.uint64)
    for offset in range(0, gram_size, 8):
        hashes ^= hashes >> 29
        hashes += packed_bytes[offset : offset + len(hashes)]
        hashes *= ODD_MULTIPLIER
    span, grams_per_window = 1, length - gram_size + 1
    while span < grams_per_window:
        offset = min(span, grams_per_window - span)
        hashes = np.minimum(hashes[:-offset], hashes[offset:])
        span = span + offset
    return hashes


def _bucket_occurrences(batches: Batches, length: int, buckets: int) -> Batches:
    """Bucket occurrences by minimizer, packing them into binary values to reduce the number of shuffled rows."""
    buffer, minimizers, n_buffered = [], [], 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        for rows, texts in Texts.of(batch["text"]).chunks():
            text_idx, start, windows, minimizer = _find_occurrences(texts, length)
            fields = [
                doc_ids[rows][text_idx],
                variants[rows][text_idx],
                minimizer.astype(np.uint32),
                start,
                windows,
            ]
            buffer.append(
                np.rec.fromarrays(
                    [*fields, np.zeros_like(windows)], _OCCURRENCE_DTYPE
                ).tobytes()
            )
            minimizers.append(minimizer)
            n_buffered += len(minimizer)
            if n_buffered > _HELD:
                yield _pack_occurrences(
                    bytearray().join(buffer), np.concatenate(minimizers), buckets
                )
                buffer, minimizers, n_buffered = [], [], 0
    if n_buffered:
        yield _pack_occurrences(
            bytearray().join(buffer), np.concatenate(minimizers), buckets
        )


def _pack_occurrences(
    buffer: bytearray, minimizers: np.ndarray, buckets: int
) -> pa.RecordBatch:
    records = np.frombuffer(buffer, _OCCURRENCE_DTYPE)
    bucket = (minimizers >> 32) % np.uint64(buckets)
    # One occurrence marks a hot minimizer as hot in its own bucket. The rest are salted per batch to limit skew.
    order = np.argsort(minimizers)
    offsets = find_run_offsets(minimizers[order])
    frequent_runs = np.flatnonzero(np.diff(offsets) > _RARE)
    counts = np.diff(offsets)[frequent_runs]
    frequent_idx = order[concat_ranges(offsets[frequent_runs], counts)]
    is_hot = np.repeat(
        _classify_minimizers(records.take(frequent_idx), lengths_to_offsets(counts))[1],
        counts,
    )
    records["hot"][frequent_idx] = is_hot
    salted_idx = frequent_idx[is_hot & (concat_ranges(0, counts) > 0)]
    bucket[salted_idx] = mix64(
        minimizers[salted_idx] + records["doc_id"][:1].astype(np.uint64)
    ) % np.uint64(buckets)

    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    records, bucket = records.take(order), bucket[order]
    offsets = find_run_offsets(bucket)
    packed = [records[start:end].tobytes() for start, end in pairwise(offsets.tolist())]
    return pa.record_batch(
        {
            "bucket": bucket[offsets[:-1]].astype(np.int32),
            "packed": pa.array(packed, pa.binary()),
        }
    )


def _group_shared_minimizers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign a group to each occurrence of a minimizer that appears in multiple documents."""
    buffer, flush_threshold = bytearray(), _HELD
    for batch in batches:
        buffer += Texts.of(batch["packed"]).data.tobytes()
        if len(buffer) > flush_threshold * _OCCURRENCE_DTYPE.itemsize:
            # A common minimizer stays common, so keep one occurrence as a marker and flush the rest.
            records, offsets = _sort_by_minimizer(buffer)
            records["hot"] = is_hot = np.repeat(
                _classify_minimizers(records, offsets)[1], np.diff(offsets)
            )
            flush_mask = is_hot & (concat_ranges(0, np.diff(offsets)) > 0)
            yield _build_region_batch(
                records[flush_mask], records["hash"][flush_mask], flush_mask[flush_mask]
            )
            buffer = bytearray(records[~flush_mask].tobytes())
            flush_threshold = max(
                flush_threshold, 2 * len(buffer) // _OCCURRENCE_DTYPE.itemsize
            )

    records, offsets = _sort_by_minimizer(buffer)
    counts = np.diff(offsets)
    doc_ids = np.ascontiguousarray(records["doc_id"])
    first_doc = np.minimum.reduceat(doc_ids, offsets[:-1])
    in_first_doc = doc_ids == np.repeat(first_doc, counts)
    first_start = np.minimum.reduceat(
        np.where(in_first_doc, records["start"], 2**31 - 1), offsets[:-1]
    )
    location_hash = mix64(
        mix64(first_doc.view(np.uint64)) + (first_start // _STRETCH).astype(np.uint64)
    )
    shared, common = _classify_minimizers(records, offsets)
    group = np.where(common, records["hash"][offsets[:-1]], location_hash)
    shared_runs = np.flatnonzero(shared)
    run_idx = np.repeat(shared_runs, counts[shared_runs])
    yield _build_region_batch(
        records.take(concat_ranges(offsets[shared_runs], counts[shared_runs])),
        group[run_idx],
        common[run_idx],
    )


def _classify_minimizers(
    records: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the minimizers: whether each appears in multiple documents, and whether it is common."""
    hot = np.maximum.reduceat(records["hot"], offsets[:-1]) > 0
    shared = hot | (
        np.minimum.reduceat(records["doc_id"], offsets[:-1])
        < np.maximum.reduceat(records["doc_id"], offsets[:-1])
    )
    return shared, hot | shared & (np.diff(offsets) > _RARE)


def _sort_by_minimizer(buffer: bytearray) -> tuple[np.ndarray, np.ndarray]:
    records = np.frombuffer(buffer, _OCCURRENCE_DTYPE)
    records = records.take(np.argsort(np.ascontiguousarray(records["hash"])))
    return records, find_run_offsets(records["hash"])


def _build_region_batch(
    records: np.ndarray, group: np.ndarray, common: np.ndarray
) -> pa.RecordBatch:
    columns = {
        name: np.ascontiguousarray(records[name])
        for name in ("doc_id", "variant", "start")
    }
    columns["windows"] = records["windows"].astype(np.int32)
    return pa.record_batch(
        columns | {"group": group.astype(np.int64), "common": common}
    )


def _merge_adjacent_regions(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        doc_id, variant, start, windows, group = (
            column.to_numpy() for column in batch.columns[:5]
        )
        # Gaps and islands: start minus the running window count is constant across contiguous regions.
        gaps = start - (np.cumsum(windows, dtype=np.int64) - windows)
        offsets = find_run_offsets(doc_id, variant, group, gaps)[:-1]
        yield batch.take(offsets).set_column(
            3, "windows", pa.array(np.add.reduceat(windows, offsets), pa.int32())
        )
