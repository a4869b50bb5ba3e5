"""Completeness and lateness audits for the receipt feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillcast.functions.numbers import total
from tillcast.functions.orders import net_cost
from tillcast.joins import null_safe_join, union_by_name
from tillcast.operators.receipt_repair import with_canonical_restaurant_id
from tillcast.ordering import with_preceding_max
from tillcast.schemas import RESTAURANT_COLUMN
from tillcast.sources.workspace import materialize

_COUNTER_PATTERN = r"\d+\z"
_GAP_KEY = ("series", "first_missing")

# Lateness thresholds, ranging from no delay to 30 days.
_DELAYS_MINUTES = (0, 1, 10, 60, 360, 1_440, 10_080, 43_200)
# Arrival time estimation: window rows on each side of a receipt, and ids per window partition.
_NEIGHBOURS, _IDS_PER_RANGE = 10, 65_536


def find_sequence_gaps(receipts: DataFrame) -> DataFrame:
    """Find gaps in each till's receipt number sequence, and receipt ids that cannot be parsed.

    A ``receipt_id`` is a ``series`` prefix followed by a counter. A sale exported without its number is not lost, so a
    restaurant's unnumbered sales between ``paused_at`` and ``resumed_at`` offset the gap. Each is assigned to the
    latest gap that started before it. Only ``unexplained_receipts`` indicate lost or suppressed sales.

    ``finding`` is ``gap``, or ``unreadable`` for an id without a counter that fits in 64 bits. For unreadable ids,
    ``series`` holds the full id and ``resumed_at`` the time of its first sale.
    """
    counter = regexp_extract("receipt_id", _COUNTER_PATTERN, 0)
    number = col("number")
    previous = col("previous")
    series = when(number.isNull(), col("receipt_id")).otherwise(
        regexp_replace("receipt_id", _COUNTER_PATTERN, "")
    )
    sales = with_canonical_restaurant_id(
        receipts.select("id", "receipt_id", RESTAURANT_COLUMN, "date_time")
    )
    numbered_sales = sales.dropna(subset=["receipt_id"]).withColumn(
        "number", counter.try_cast("long")
    )
    first_seen_aggs = F.min(RESTAURANT_COLUMN).alias(RESTAURANT_COLUMN), F.min(
        "date_time"
    ).alias("resumed_at")
    receipt_numbers = materialize(
        numbered_sales.groupBy(series.alias("series"), number).agg(*first_seen_aggs),
        "receipt-numbers",
    )

    valid_numbers = receipt_numbers.filter(number.isNotNull())
    with_previous = with_preceding_max(
        valid_numbers,
        ["series", "number"],
        struct(*receipt_numbers.columns),
        "previous",
    )
    gaps = with_previous.filter(
        (col("series") == previous["series"]) & (number - 1 > previous["number"])
    ).select(
        "series",
        (previous["number"] + 1).alias("first_missing"),
        (number - 1).alias("last_missing"),
        (number - previous["number"] - 1).alias("missing_receipts"),
        coalesce(RESTAURANT_COLUMN, previous[RESTAURANT_COLUMN]).alias(
            RESTAURANT_COLUMN
        ),
        previous["resumed_at"].alias("paused_at"),
        "resumed_at",
    )
    findings = {
        "gap": _reconcile_gaps(
            materialize(gaps, "gaps"), sales.filter(col("receipt_id").isNull())
        ),
        "unreadable": receipt_numbers.filter(number.isNull()).drop("number"),
    }
    return union_by_name(
        df.select(lit(finding).alias("finding"), "*")
        for finding, df in findings.items()
    )


def _reconcile_gaps(gaps: DataFrame, unnumbered_sales: DataFrame) -> DataFrame:
    gap = col("latest_gap")
    event_time = col("date_time")
    gap_struct = struct(RESTAURANT_COLUMN, "paused_at", *_GAP_KEY, "resumed_at").alias(
        "gap"
    )
    gap_events = gaps.select(
        RESTAURANT_COLUMN,
        col("paused_at").alias("date_time"),
        lit(False).alias("is_sale"),
        gap_struct,
    )
    sale_events = unnumbered_sales.select(
        RESTAURANT_COLUMN, event_time, lit(True).alias("is_sale"), "id"
    ).distinct()
    events = union_by_name([gap_events, sale_events]).dropna(
        subset=[RESTAURANT_COLUMN, "date_time"]
    )
    with_latest_gap = with_preceding_max(
        events,
        [RESTAURANT_COLUMN, "date_time", "is_sale", "id", "gap"],
        col("gap"),
        "latest_gap",
    )
    is_sale_in_gap = (
        col("is_sale")
        & (gap[RESTAURANT_COLUMN] == col(RESTAURANT_COLUMN))
        & (event_time <= coalesce(gap["resumed_at"], event_time))
    )
    sale_counts = (
        with_latest_gap.filter(is_sale_in_gap)
        .groupBy(*(gap[name].alias(name) for name in _GAP_KEY))
        .count()
    )
    explained_count = least(zeroifnull("count"), "missing_receipts")
    count_columns = {
        "explained_receipts": explained_count,
        "unexplained_receipts": col("missing_receipts") - explained_count,
    }
    return (
        null_safe_join(gaps, sale_counts, _GAP_KEY, "left")
        .withColumns(count_columns)
        .drop("count")
    )


def measure_lateness(
    receipts: DataFrame,
    delays_minutes: Sequence[int] = _DELAYS_MINUTES,
    max_clock_skew_days: int = 90,
) -> DataFrame:
    """For each delay, compute the late receipts and revenue that a job would miss if it waited only that long.

    Receipts are assumed to arrive in ``id`` order. Arrival time is estimated as the rolling median of sale times,
    which is robust to a few wrong clocks. Receipts more than ``max_clock_skew_days`` before or after that estimate
    count as ``clock_faults`` and are excluded from the lateness metrics. Rows with a null id or time are dropped.
    """
    arrivals = (
        receipts.dropna(subset=["id", "date_time"])
        .groupBy("id", "date_time")
        .agg(count("*").alias("rows"), F.sum(net_cost()).alias("revenue"))
    )
    lateness = col("behind")
    row_count = col("rows")
    has_valid_clock = F.abs(lateness) <= expr(f"INTERVAL {max_clock_skew_days} DAYS")

    def build_lateness_metrics(minutes: int) -> Column:
        is_late = has_valid_clock & (lateness > expr(f"INTERVAL {minutes} MINUTES"))
        return struct(
            lit(minutes).alias("delay_minutes"),
            total(when(is_late, row_count)).alias("late_rows"),
            try_divide(
                total(when(is_late, row_count)), F.sum(when(has_valid_clock, row_count))
            ).alias("late_share"),
            total(when(is_late, col("revenue"))).alias("late_net_revenue"),
            total(when(~has_valid_clock, row_count)).alias("clock_faults"),
        )

    with_lateness = _with_arrival_time(arrivals).withColumn(
        "behind", col("arrived_at") - col("date_time")
    )
    return with_lateness.agg(
        array(*map(build_lateness_metrics, delays_minutes)).alias("missed")
    ).select(inline("missed"))


def _with_arrival_time(arrivals: DataFrame) -> DataFrame:
    """Add ``arrived_at``, the rolling median sale time. The window is symmetric so an in-order feed is never late."""
    id_window = Window.partitionBy(expr(f"id div {_IDS_PER_RANGE}")).orderBy(
        "id", "date_time"
    )
    frames = {
        "before": id_window.rowsBetween(-_NEIGHBOURS, -1),
        "after": id_window.rowsBetween(1, _NEIGHBOURS),
    }
    with_neighbours = arrivals.withColumns(
        {side: collect_list("date_time").over(frame) for side, frame in frames.items()}
    )
    half_width = least(size("before"), size("after"))
    sale_times = F.slice(
        concat("before", array("date_time"), "after"),
        size("before") - half_width + 1,
        2 * half_width + 1,
    )
    return with_neighbours.withColumn("arrived_at", sort_array(sale_times)[half_width])
