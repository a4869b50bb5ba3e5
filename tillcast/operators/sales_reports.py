"""Revenue and order reports that do not depend on weather data.

Duplicate rows, refunds and unusual discounts are included as is, unless a report states that it counts distinct
orders. Sums ignore nulls and are null if there are no values. Every report pre-aggregates to a calendar grain,
so windows and subtotals never process individual receipts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count,
    count_distinct,
    greatest,
    grouping_id,
    hour,
    lag,
    lit,
    median,
    unix_date,
    weekday,
    when,
)

from tillcast.functions.dates import month_start
from tillcast.functions.numbers import total
from tillcast.functions.orders import net_cost, order_size_counts
from tillcast.operators.placing import with_receipt_date, filter_receipts_by_year
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import RESTAURANT_COLUMN, RESTAURANT_DAY_KEY, SIZE_COLUMNS

# Minimum previous-month revenue required to compute a month-over-month ratio.
_MIN_BASE_REVENUE = 0.01


def revenue_rollup(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up the year's revenue by country, city and restaurant, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a group with a null key.
    """
    levels = ("country", "city", RESTAURANT_COLUMN)
    metrics = {
        "gross_revenue": col("total_cost"),
        "discount_given": col("total_cost") * col("discount"),
        "net_revenue": net_cost(),
    }
    restaurant_totals = (
        filter_receipts_by_year(receipts, rules)
        .groupBy(*levels)
        .agg(
            count("*").alias("receipt_rows"),
            *(F.sum(expr).alias(name) for name, expr in metrics.items()),
        )
    )
    agg_exprs = [
        total("receipt_rows").alias("receipt_rows"),
        *(F.sum(name).alias(name) for name in metrics),
    ]
    depth = len(levels) - bit_count(grouping_id())
    subtotals = restaurant_totals.groupingSets(
        [levels, levels[:2], levels[:1]], *levels
    ).agg(depth.alias("depth"), *agg_exprs)
    # `rollup` would omit the grand total row for a year with no receipts.
    grand_total = restaurant_totals.agg(lit(0).alias("depth"), *agg_exprs)
    report = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return report.select("depth", *levels, "receipt_rows", *metrics)


def compute_monthly_revenue(receipts: DataFrame) -> DataFrame:
    """Compute each franchise's monthly net revenue, active restaurants and month-over-month revenue ratio."""
    valid_receipts = receipts.dropna(subset=["franchise_id", "date_time"])
    monthly = valid_receipts.groupBy(
        "franchise_id", month_start(col("date_time")).alias("month_start")
    ).agg(
        count("*").alias("receipt_rows"),
        count_distinct(RESTAURANT_COLUMN).alias("restaurants"),
        F.sum(net_cost()).alias("net_revenue"),
    )
    window = Window.partitionBy("franchise_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    with_previous = monthly.withColumn(
        "previous_net_revenue", when(is_consecutive, lag("net_revenue").over(window))
    )
    previous_revenue = col("previous_net_revenue")
    return with_previous.withColumn(
        "revenue_ratio",
        when(
            previous_revenue >= _MIN_BASE_REVENUE, col("net_revenue") / previous_revenue
        ),
    )


def compute_rolling_revenue(receipts: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute orders and net revenue per restaurant and trading day, with totals over the trailing ``window_days``."""
    valid_receipts = with_receipt_date(
        receipts.dropna(subset=[RESTAURANT_COLUMN, "date_time"])
    )
    daily = valid_receipts.groupBy(*RESTAURANT_DAY_KEY).agg(
        count("receipt_id").alias("orders"), F.sum(net_cost()).alias("net_revenue")
    )
    trailing_window = (
        Window.partitionBy(RESTAURANT_COLUMN)
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    rolling_totals = daily.withColumn("day_number", unix_date("date")).withColumns(
        {
            f"orders_{window_days}d": F.sum("orders").over(trailing_window),
            f"net_revenue_{window_days}d": F.sum("net_revenue").over(trailing_window),
            f"trading_days_{window_days}d": count("*")
            .over(trailing_window)
            .cast("int"),
        }
    )
    return rolling_totals.drop("day_number")


def compute_hourly_order_mix(
    receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each franchise's orders by size, ``day_of_week`` (1 is Monday) and ``hour_of_day``."""
    dated_receipts = with_receipt_date(filter_receipts_by_year(receipts, rules))
    hourly = dated_receipts.groupBy(
        "franchise_id", "date", hour("date_time").alias("hour_of_day")
    ).agg(*order_size_counts())
    return hourly.groupBy(
        "franchise_id", (weekday("date") + 1).alias("day_of_week"), "hour_of_day"
    ).agg(
        *(F.sum(name).alias(name) for name in SIZE_COLUMNS.values()),
        count("*").alias("trading_days"),
    )


def find_outlier_days(
    receipts: DataFrame, threshold: float = 4.0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find days whose distinct order count is far from the restaurant's median for that weekday.

    ``score`` is the difference from the median divided by the median absolute deviation (MAD), with the MAD
    floored at one order. Returns days whose absolute score exceeds ``threshold``.
    """
    valid_receipts = with_receipt_date(
        filter_receipts_by_year(receipts, rules).dropna(
            subset=[RESTAURANT_COLUMN, "receipt_id"]
        )
    )
    daily_orders = valid_receipts.groupBy(*RESTAURANT_DAY_KEY).agg(
        count_distinct("receipt_id").alias("orders")
    )
    weekday_window = Window.partitionBy(RESTAURANT_COLUMN, "weekday")
    deviation = col("orders") - col("median_orders")
    scored = (
        daily_orders.withColumn("weekday", weekday("date"))
        .withColumn("median_orders", median("orders").over(weekday_window))
        .withColumn("median_deviation", median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / greatest("median_deviation", lit(1.0)))
    )
    return scored.filter(F.abs("score") > threshold).drop("weekday")
