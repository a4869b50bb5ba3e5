"""Daily order statistics per restaurant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tillcast.functions.orders import (
    largest_size_sold,
    most_frequent_size,
    order_size_counts,
)
from tillcast.joins import null_safe_join, salted_join
from tillcast.operators.placing import get_enrichment_weather, sales
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import (
    LOCATION_DAY_KEY,
    RESTAURANT_COLUMN,
    RESTAURANT_DAY_KEY,
    SIZE_COLUMNS,
)


def count_matched_orders(
    receipts: DataFrame,
    weather: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by_reading: bool = False,
) -> DataFrame:
    """Count orders by size for each restaurant, date and cell with matching weather.

    An order counts once per matching weather row. Both sides are pre-aggregated and their counts
    multiplied, which avoids a row-level join.

    Args:
        by_reading: Repeat the counts for each weather row, with its columns, instead of multiplying them. The
            totals are the same, and callers that also need the readings avoid a second weather join.
    """
    order_counts = (
        sales(receipts, rules)
        .groupBy(RESTAURANT_COLUMN, *LOCATION_DAY_KEY)
        .agg(*order_size_counts())
    )
    if by_reading:
        return null_safe_join(
            order_counts, get_enrichment_weather(weather, rules), LOCATION_DAY_KEY
        )
    reading_counts = (
        get_enrichment_weather(weather, rules)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(count("*").alias("matches"))
    )
    weighted_counts = [
        (col(name) * col("matches")).alias(name) for name in SIZE_COLUMNS.values()
    ]
    return null_safe_join(order_counts, reading_counts, LOCATION_DAY_KEY).select(
        RESTAURANT_COLUMN, *LOCATION_DAY_KEY, *weighted_counts
    )


def compute_daily_order_stats(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute order counts by size and the largest size sold per non-null restaurant and date with matching weather."""
    cell_counts = count_matched_orders(
        receipts.dropna(subset=[RESTAURANT_COLUMN]), weather, rules
    )
    daily_counts = cell_counts.groupBy(*RESTAURANT_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in SIZE_COLUMNS.values())
    )
    return daily_counts.withColumn("most_popular_order_type", largest_size_sold())


def with_most_frequent_size(stats: DataFrame) -> DataFrame:
    """Add ``most_frequent_order_type``, the size with the highest order count."""
    return stats.withColumn("most_frequent_order_type", most_frequent_size())


def restaurant_days(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute distinct ``orders`` and ``max_tmpr_c`` per non-null restaurant and date with matching weather.

    Duplicate rows in either table do not affect the result, which makes it the basis for comparisons and models.
    """
    daily_highs = (
        get_enrichment_weather(weather, rules)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(F.max("avg_tmpr_c").alias("high"))
    )
    restaurant_sales = sales(receipts.dropna(subset=[RESTAURANT_COLUMN]), rules).select(
        RESTAURANT_COLUMN, "receipt_id", *LOCATION_DAY_KEY
    )
    # Use a left join and filter at the end so the planner cannot broadcast the receipts.
    joined = salted_join(restaurant_sales, daily_highs, LOCATION_DAY_KEY, "left")
    matched_id = when(col("high").isNotNull(), col("receipt_id"))
    daily_stats = joined.groupBy(*RESTAURANT_DAY_KEY).agg(
        F.max("high").alias("max_tmpr_c"), count_distinct(matched_id).alias("orders")
    )
    return daily_stats.dropna(subset=["max_tmpr_c"])
