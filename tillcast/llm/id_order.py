"""Helpers for processing documents in ``doc_id`` order without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    lead,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
)

from tillcast.llm.columns import array_literal, binary_search_steps
from tillcast.llm.tasks import get_shuffle_partitions

_MIN_ID = -(2**63)
_RING_SORT_COLUMNS = ("guest", "doc_id", "text")


def find_range_index(key: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the index of the last value <= ``key`` in the ascending ``lower_bounds``, or 0 if there is none."""
    bounds_array = array_literal(lower_bounds, "long")

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step) <= key, index + step).otherwise(
            index
        )

    return aggregate(binary_search_steps(len(lower_bounds)), lit(0), advance)


def partition_as_ring(docs: DataFrame) -> DataFrame:
    """Range-partition ``doc_id`` and ``text`` in one shuffle so that :func:`lead_in_ring` can read the next document.

    Ids are split into ranges with similar row counts. Each range ends with an overlap row flagged as ``guest``: a
    copy of the next range's first document, wrapping around after the last range. Filter these rows out after
    computing the lead values. Null ids sort first, and ties are broken by text.
    """
    key = coalesce("doc_id", lit(_MIN_ID))
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    fractions = array_literal([i / n_partitions for i in range(n_partitions)], "double")
    splits = (
        docs.agg(percentile_approx(key, fractions, 20 * n_partitions)).first()[0] or []
    )
    # Quantiles can lose precision in floating point, so look up the exact minimum id of each range.
    bounds = sorted(
        min_id
        for _, min_id in docs.groupBy(find_range_index(key, splits))
        .agg(F.min(key))
        .collect()
    ) or [0]

    range_index = col("home")
    primary = struct(range_index.alias("range_no"), lit(False).alias("guest"))
    overlap = struct(
        pmod(range_index - 1, lit(len(bounds))).alias("range_no"),
        lit(True).alias("guest"),
    )
    targets = when(
        key == array_literal(bounds, "long")[range_index], array(primary, overlap)
    ).otherwise(array(primary))
    indexed = docs.select("doc_id", "text", find_range_index(key, bounds).alias("home"))
    partitioned = indexed.select("doc_id", "text", inline(targets)).repartitionById(
        len(bounds), "range_no"
    )
    return partitioned.sortWithinPartitions("range_no", *_RING_SORT_COLUMNS)


def lead_in_ring(column: Column | str) -> Column:
    """Return the next document's value of ``column``. Use on the output of :func:`partition_as_ring`."""
    return lead(column).over(
        Window.partitionBy("range_no").orderBy(*_RING_SORT_COLUMNS)
    )
