"""Document fingerprints based on closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer (k consecutive UTF-8 bytes) is a closed syncmer if its first or last s-mer (substring of s bytes) has the
minimum hash of all its s-mers. Selection depends only on the k-mer itself, so a passage has the same anchors in
any context, and an edit affects only the anchors it overlaps. About 2 / (k - s + 1) of all k-mers are selected,
and consecutive anchors are at most k - s bytes apart.

A fingerprint is a sorted array of anchors. Each is encoded as a long: the byte offset times 2**32, plus 32 bits of
the k-mer's hash. A final sentinel anchor encodes the length and hash of the whole text, so that short, empty and
null texts also have a fingerprint.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.columns import (
    nest_row,
    binary_search_steps,
    let,
    unnest_row,
    utf8_bytes,
)
from tillcast.llm.id_order import lead_in_ring

# A long text is scanned in overlapping segments of this many k-mers.
_SEGMENT_BYTES = 8192
_HASH_MASK = 2**32 - 1


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer length ``k`` and the s-mer length ``s`` used to select anchors, both in bytes."""

    k: int = 28
    s: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k - 1:
            raise ValueError("s must be positive and at least two below k")


def with_fingerprints(
    docs: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column computed over each full text. All rows are preserved regardless of ``doc_id``.

    The partition key also includes the text and input partition id to avoid skew from hot ids or duplicate rows.
    """
    partitioned_df = nest_row(
        docs, lot=xxhash64("doc_id", "text", spark_partition_id())
    ).repartition("lot")
    fingerprinted_df = _with_anchors(
        partitioned_df, "lot", "row.text", "fingerprint", config, first=lit(0)
    )
    return unnest_row(fingerprinted_df, {"fingerprint": col("fingerprint")})


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the position-aware Dice similarity of two fingerprints.

    Anchors are matched in two ways, and the higher match count is used: by absolute position, which handles
    in-place edits, and by distance to the same next anchor, which handles shifted text.
    """
    absolute_matches = array_intersect(left, right)
    relative_matches = array_intersect(
        _anchor_pair_keys(left), _anchor_pair_keys(right)
    )
    return (
        2
        * greatest(size(absolute_matches), size(relative_matches))
        / (size(left) + size(right))
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format the anchors as space-separated hex values. The last eight digits of each are its hash."""
    return array_join(transform(fingerprint, lambda anchor: F.hex(anchor)), " ")


def compare_revisions(
    ring_df: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Compute each document's similarity to its revision and, as a baseline for unrelated text, to the next document.

    ``ring_df`` is the output of :func:`tillcast.llm.id_order.partition_as_ring` plus a ``revision`` text column. The
    result has ``doc_id``, both texts, ``fingerprint``, ``revision_fingerprint``, ``near_revision`` and ``near_next``.
    Anchors that end before a revision's first change are reused. No additional shuffle is needed.
    """
    fingerprint = col("fingerprint")
    revision_fingerprint = col("revision_fingerprint")
    resume_offset = col("resume")
    fingerprinted_df = _with_anchors(
        ring_df, "range_no", "text", "fingerprint", config, first=lit(0)
    )
    paired_df = fingerprinted_df.withColumn(
        "next_fingerprint", lead_in_ring(fingerprint)
    ).filter(~col("guest"))

    prefix_length = let(
        utf8_bytes("text"),
        lambda old: let(
            utf8_bytes("revision"), lambda new: _common_prefix_length(old, new)
        ),
    )
    paired_df = paired_df.withColumn(
        "resume", greatest(prefix_length - config.k + 1, lit(0))
    )
    rescanned_df = _with_anchors(
        paired_df, "range_no", "revision", "fresh", config, first=resume_offset
    )
    reused_anchors = F.filter(
        fingerprint, lambda anchor: shiftright(anchor, 32) < resume_offset
    )
    return rescanned_df.withColumn(
        "revision_fingerprint", concat(reused_anchors, "fresh")
    ).select(
        "doc_id",
        "text",
        "revision",
        fingerprint,
        revision_fingerprint,
        fingerprint_similarity(fingerprint, revision_fingerprint).alias(
            "near_revision"
        ),
        fingerprint_similarity(fingerprint, col("next_fingerprint")).alias("near_next"),
    )


def _with_anchors(
    df: DataFrame,
    partition_col: str,
    text_col: str,
    output_col: str,
    config: SyncmerConfig,
    first: Column,
) -> DataFrame:
    """Add ``output_col`` with the anchors of ``text_col``, starting at byte offset ``first``.

    K-mers are exploded into rows because Spark generates code for row filters but interprets higher-order array
    functions. ``df`` is already partitioned by ``partition_col``, so regrouping the selected k-mers needs no shuffle.
    """
    k = config.k
    last_offset = config.k - config.s
    position = col("at")
    group_keys = {"part": col(partition_col), "number": monotonically_increasing_id()}

    def build_segment(data: Column, start: Column) -> Column:
        row = when(start == col("first"), col("row")).alias("row")
        return struct(
            row,
            start.alias("start"),
            substring(data, start + 1, _SEGMENT_BYTES + k - 1).alias("segment"),
        )

    def split_into_segments(data: Column) -> Column:
        return transform(
            sequence("first", F.length(data), lit(_SEGMENT_BYTES)),
            lambda start: build_segment(data, start),
        )

    def hash_smer(offset: int) -> Column:
        return xxhash64(substring("segment", position + offset, config.s))

    segments_df = nest_row(df, **group_keys, first=first).select(
        *group_keys, inline(let(utf8_bytes(f"row.{text_col}"), split_into_segments))
    )
    # Positions are 1-based. Position 0 is a placeholder that preserves the input row through the filter.
    kmers_df = segments_df.withColumn(
        "at", explode(sequence(lit(0), greatest(F.length("segment") - k + 1, lit(0))))
    )
    # Explode a single-element array so the optimiser does not inline and recompute this for each comparison.
    hashed_df = kmers_df.withColumn(
        "edge", explode(array(least(hash_smer(0), hash_smer(last_offset))))
    )
    is_closed = reduce(
        operator.and_,
        (col("edge") <= hash_smer(offset) for offset in range(1, last_offset)),
    )
    anchor = when(
        position > 0,
        _encode_anchor(col("start") + position - 1, substring("segment", position, k)),
    ).alias("anchor")
    syncmers_df = hashed_df.filter((position == 0) | is_closed).select(
        *group_keys, anchor, when(position == 0, col("row")).alias("row")
    )

    grouped_df = syncmers_df.groupBy(*group_keys).agg(
        collect_list("anchor").alias("anchors"), F.first("row", True).alias("row")
    )
    sentinel_anchor = _encode_anchor(
        F.length(utf8_bytes(f"row.{text_col}")), utf8_bytes(f"row.{text_col}")
    )
    return unnest_row(
        grouped_df,
        {
            partition_col: col("part"),
            output_col: array_append(sort_array("anchors"), sentinel_anchor),
        },
    )


def _encode_anchor(position: Column, content: Column) -> Column:
    return shiftleft(position.cast("long"), 32).bitwiseOR(
        xxhash64(content).bitwiseAND(_HASH_MASK)
    )


def _anchor_pair_keys(anchors: Column) -> Column:
    """Return a key for each anchor that combines its hash, the next anchor's hash and the distance between them."""

    def encode_pair(anchor: Column, index: Column) -> Column:
        return shiftleft(anchor, 32).bitwiseXOR(
            coalesce(get(anchors, index + 1), anchor) - anchor
        )

    return transform(anchors, encode_pair)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two byte strings."""
    min_length = least(F.length(left), F.length(right))

    def extend_prefix(length: Column, step: Column) -> Column:
        is_match = substring(left, length + 1, step) == substring(
            right, length + 1, step
        )
        return when((step <= min_length - length) & is_match, length + step).otherwise(
            length
        )

    return aggregate(binary_search_steps(2**30), lit(0), extend_prefix)
