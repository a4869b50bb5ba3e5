"""Exact substring deduplication: remove every passage that also occurs in an earlier document.

A suffix array of the whole corpus would not fit on one machine. Instead, passages are partitioned by content so that
all occurrences of a window fall in the same group (:mod:`tillcast.llm.minimizers`). Blocks of complete groups are
then searched using the Burrows-Wheeler transform (:mod:`tillcast.llm.burrows_wheeler`).

Boilerplate would skew the group sizes, so identical passages with a frequent minimizer are first deduplicated by an
aggregation that keeps the earliest. Groups still too large for one block are deduplicated per window in the same way.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tillcast.joins import null_safe_join
from tillcast.llm.burrows_wheeler import find_repeated_spans
from tillcast.llm.columns import nest_row, let, unnest_row, utf8_bytes
from tillcast.llm.minimizers import find_candidate_regions
from tillcast.llm.tasks import Batches, map_batches, get_shuffle_partitions
from tillcast.llm.texts import Texts, find_run_offsets, split_by_weight
from tillcast.sources.workspace import materialize

MAX_GROUP_BYTES = 2_000_000

_BLOCK_BYTES = 200_000
_TEXT_KEY = ["doc_id", "variant"]


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Return ``docs`` with the removed byte ranges in ``spans`` and the remaining bytes in ``kept``.

    A UTF-8 byte is removed if it is in a substring of ``length`` bytes that also occurs in a document with a smaller
    ``doc_id``. Substrings are matched on the original input and never cross document boundaries. ``spans`` lists the
    maximal removed ranges as sorted, end-exclusive (``start``, ``end``) byte offsets. A span can split a multi-byte
    character, so ``kept`` is binary. Rows with the same id are not matched against each other, and rows with a null
    id are excluded from matching. ``max_group_bytes`` bounds task memory and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    rows = nest_row(docs, doc_id=col("doc_id").cast("long"), variant=F.hash("text"))
    texts = rows.filter(col("doc_id").isNotNull()).select(
        *_TEXT_KEY, col("row.text").alias("text")
    )
    regions = materialize(find_candidate_regions(texts, length), "stretches")
    passages = materialize(_extract_passages(texts, regions, length), "passages")

    flagged = materialize(
        _flag_duplicate_passages(passages.filter("common")), "common-passages"
    )
    duplicate_spans = _to_full_spans(flagged.filter("is_later"))
    passages = passages.filter(~col("common")).unionByName(
        flagged.filter(~col("is_later")).drop("is_later")
    )

    group_sizes = passages.groupBy("group").agg(
        F.sum(F.length("passage")).alias("bytes")
    )
    oversized = materialize(
        group_sizes.filter(col("bytes") > max_group_bytes), "oversized-groups"
    )
    if not oversized.isEmpty():
        windows = _explode_windows(
            null_safe_join(passages, oversized, ["group"], "left_semi"), length
        )
        duplicate_spans = duplicate_spans.union(
            _to_full_spans(_flag_duplicate_passages(windows).filter("is_later"))
        )
        passages = null_safe_join(passages, oversized, ["group"], "left_anti")

    # The search is expensive relative to its input size, so set the partition count to prevent AQE coalescing.
    grouped = passages.repartition(
        get_shuffle_partitions(docs.sparkSession), "group"
    ).sortWithinPartitions("group")
    bwt_spans = map_batches(
        grouped,
        partial(_find_spans_in_partition, length=length),
        "doc_id long, variant int, start int, end int",
    )
    removed_spans = materialize(
        _merge_spans(duplicate_spans.union(bwt_spans)), "removed-spans"
    )

    spans = coalesce("spans", array())
    return unnest_row(
        rows.join(removed_spans, _TEXT_KEY, "left"),
        {"spans": spans, "kept": _remove_spans(utf8_bytes("row.text"), spans)},
    )


def _extract_passages(texts: DataFrame, regions: DataFrame, length: int) -> DataFrame:
    """Extract the bytes of each candidate region into a ``passage`` column."""
    region_set = collect_set(struct("start", "windows", "group", "common")).alias(
        "stretches"
    )

    def extract_passage(data: Column, region: Column) -> Column:
        content = substring(data, region["start"] + 1, region["windows"] + length - 1)
        return struct(
            *(region[name].alias(name) for name in ("start", "group", "common")),
            content.alias("passage"),
        )

    passages = let(
        utf8_bytes(),
        lambda data: transform(
            "stretches", lambda region: extract_passage(data, region)
        ),
    )
    return texts.join(regions.groupBy(*_TEXT_KEY).agg(region_set), _TEXT_KEY).select(
        *_TEXT_KEY, inline(passages)
    )


def _flag_duplicate_passages(passages: DataFrame) -> DataFrame:
    first_occurrences = passages.groupBy("passage").agg(F.min("doc_id").alias("first"))
    joined = null_safe_join(passages, first_occurrences, ["passage"])
    return joined.withColumn("is_later", col("doc_id") > col("first")).drop("first")


def _explode_windows(passages: DataFrame, length: int) -> DataFrame:
    starts = sequence(lit(1), F.length("passage") - length + 1)
    windows = let(
        col("passage"),
        lambda data: transform(starts, lambda pos: substring(data, pos, length)),
    )
    exploded = passages.select(
        *_TEXT_KEY, "start", posexplode(windows).alias("step", "passage")
    )
    return exploded.withColumn("start", col("start") + col("step"))


def _to_full_spans(passages: DataFrame) -> DataFrame:
    return passages.select(
        *_TEXT_KEY, "start", (col("start") + F.length("passage")).alias("end")
    )


def _find_spans_in_partition(batches: Batches, length: int) -> Batches:
    for block in _rebatch_by_group(batches):
        row_indices, start, end = find_repeated_spans(
            Texts.of(block["passage"]), block["doc_id"].to_numpy(), length
        )
        offset = block["start"].to_numpy()[row_indices]
        span_columns = {
            "start": pa.array(offset + start, pa.int32()),
            "end": pa.array(offset + end, pa.int32()),
        }
        yield pa.record_batch(
            {name: block[name].take(row_indices) for name in _TEXT_KEY} | span_columns
        )


def _rebatch_by_group(batches: Batches) -> Batches:
    """Rebatch passages sorted by group into blocks of complete groups, carrying the last block into the next batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_offsets = find_run_offsets(batch["group"].to_numpy())
        parts = split_by_weight(
            np.diff(Texts.of(batch["passage"]).bounds[group_offsets]), _BLOCK_BYTES
        )
        *complete_blocks, last_block = [
            batch[group_offsets[part.start] : group_offsets[part.stop]]
            for part in parts
        ]
        yield from complete_blocks
        pending = [last_block]
    yield from pending


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per text."""
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_run_ids = with_run_starts.withColumn(
        "run", count_if("opens").over(window_spec)
    )
    merged = with_run_ids.groupBy(*_TEXT_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_bytes(data: Column, start: Column, end: Column) -> Column:
        # array_join only accepts strings. The casts preserve the bytes even if they are not valid UTF-8.
        return substring(data, start + 1, end - start).cast("string")

    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(data))
        return array_join(
            zip_with(starts, ends, lambda start, end: slice_bytes(data, start, end)), ""
        ).cast("binary")

    return let(text, concat_remaining)
