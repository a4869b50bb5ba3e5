"""Correction of restaurant ids, positions and franchise names using the most frequent values across receipts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    datediff,
    desc,
    first,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillcast.functions.geo import grid_cell_columns
from tillcast.functions.numbers import weighted_mode
from tillcast.joins import null_safe_join
from tillcast.operators.placing import with_receipt_date
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import LOCATION_KEY, RESTAURANT_COLUMN


def find_restaurant_aliases(receipts: DataFrame) -> DataFrame:
    """Return each spelling of a restaurant id with its ``receipt_rows`` count and canonical id (``usual_id``).

    Spellings that differ only in case, Unicode form or surrounding spaces refer to the same restaurant. The
    canonical id is the most frequent spelling, with ties broken by lowest value.
    """
    spelling_counts = (
        receipts.dropna(subset=[RESTAURANT_COLUMN])
        .groupBy(RESTAURANT_COLUMN)
        .agg(count("*").alias("receipt_rows"))
    )
    restaurant_window = Window.partitionBy(
        collate(trim(RESTAURANT_COLUMN), "UNICODE_CI")
    )
    canonical_id = first(RESTAURANT_COLUMN).over(
        restaurant_window.orderBy(desc("receipt_rows"), RESTAURANT_COLUMN)
    )
    return spelling_counts.select(
        RESTAURANT_COLUMN, canonical_id.alias("usual_id"), "receipt_rows"
    )


def with_canonical_restaurant_id(receipts: DataFrame) -> DataFrame:
    """Replace each restaurant id with its canonical spelling."""
    joined = null_safe_join(
        receipts,
        find_restaurant_aliases(receipts).drop("receipt_rows"),
        [RESTAURANT_COLUMN],
        "left",
    )
    return joined.withColumn(RESTAURANT_COLUMN, col("usual_id")).drop("usual_id")


def repair_positions(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace positions outside a restaurant's home cell with that cell, so the receipts join to its weather.

    The home cell is the grid cell containing more than half of the restaurant's usable positions. Restaurants
    without one, such as food trucks, are unchanged. ``position_fault`` records why a position was replaced:
    ``missing``, ``zero``, ``swapped`` or ``drifted``. It is null for all other receipts.
    """
    lat = col("lat")
    lng = col("lng")
    cell = grid_cell_columns(rules.decimals)
    is_zero_position = (lat == 0) & (lng == 0)
    valid_receipts = receipts.dropna(subset=[RESTAURANT_COLUMN, *LOCATION_KEY]).filter(
        ~is_zero_position
    )
    cell_counts = (
        valid_receipts.withColumns(cell)
        .groupBy(RESTAURANT_COLUMN, *LOCATION_KEY)
        .count()
    )
    home_cells = cell_counts.groupBy(RESTAURANT_COLUMN).agg(
        when(
            F.max("count") * 2 > F.sum("count"), max_by(struct(*LOCATION_KEY), "count")
        ).alias("home")
    )
    home_cell = col("home")
    fault = (
        when(
            home_cell.isNull()
            | ((cell["lat"] == home_cell["lat"]) & (cell["lng"] == home_cell["lng"])),
            None,
        )
        .when(lat.isNull() | lng.isNull(), "missing")
        .when(is_zero_position, "zero")
        .when(
            (cell["lat"] == home_cell["lng"]) & (cell["lng"] == home_cell["lat"]),
            "swapped",
        )
        .otherwise("drifted")
    )
    flagged = null_safe_join(
        receipts, home_cells, [RESTAURANT_COLUMN], "left"
    ).withColumn("position_fault", fault)
    needs_repair = col("position_fault").isNotNull()
    return flagged.withColumns(
        {
            axis: when(needs_repair, home_cell[axis]).otherwise(col(axis))
            for axis in LOCATION_KEY
        }
    ).drop("home")


def build_franchise_name_history(
    receipts: DataFrame, min_run_days: int = 3, max_gap_days: int = 365
) -> DataFrame:
    """Build each franchise's name history across all years, as periods from ``first_date`` to ``last_date``.

    Each day is assigned its most frequent name, with ties broken by lowest value. To exclude misprints, a name must last
    ``min_run_days`` consecutive trading days; a franchise with no such run keeps its longest runs. An isolated date
    more than ``max_gap_days`` from all of the franchise's other dates is treated as a clock reset and dropped.
    """
    id_column = "franchise_id"
    name_column = "franchise_name"
    first_date = col("first_date")
    date_window = Window.partitionBy(id_column).orderBy(first_date)

    def merge_consecutive_periods(periods: DataFrame) -> DataFrame:
        with_change_flag = periods.withColumn(
            "renamed", ~col(name_column).eqNullSafe(lag(name_column).over(date_window))
        )
        numbered_periods = with_change_flag.withColumn(
            "period_no", count_if("renamed").over(date_window).cast("int")
        )
        sum_aggs = [F.sum(column).alias(column) for column in ("receipt_rows", "days")]
        date_range_aggs = F.min(first_date).alias("first_date"), F.max(
            "last_date"
        ).alias("last_date")
        return numbered_periods.groupBy(id_column, "period_no", name_column).agg(
            *date_range_aggs, *sum_aggs
        )

    name_counts = (
        with_receipt_date(receipts)
        .dropna(subset=[id_column, name_column, "date"])
        .groupBy(id_column, name_column, "date")
        .count()
    )
    daily_names = name_counts.groupBy(id_column, col("date").alias("first_date")).agg(
        weighted_mode(name_column, "count").alias(name_column),
        F.max("count").alias("receipt_rows"),
    )
    gap_days = least(
        datediff(first_date, lag(first_date).over(date_window)),
        datediff(lead(first_date).over(date_window), first_date),
    )
    trading_days = daily_names.withColumn("break", zeroifnull(gap_days)).filter(
        col("break") <= max_gap_days
    )
    runs = merge_consecutive_periods(
        trading_days.withColumns({"last_date": first_date, "days": lit(1)})
    )
    required_days = least(
        F.max("days").over(Window.partitionBy(id_column)), lit(min_run_days)
    )
    return merge_consecutive_periods(
        runs.withColumn("needed", required_days).filter("days >= needed")
    ).drop("days")
