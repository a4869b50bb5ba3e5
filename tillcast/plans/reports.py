"""Reports on orders, revenue and the promotion."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import estimates, order_stats, promo_reports, sales_reports
from tillcast.sources.tables import read_table, read_tables


def restaurant_day_order_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count each restaurant's daily orders by size and report the largest and most frequent sizes sold."""
    stats_df = order_stats.compute_daily_order_stats(
        *read_tables(spark, tables, "receipts", "weather")
    )
    return order_stats.with_most_frequent_size(stats_df)


def revenue_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up the year's gross revenue, discounts and net revenue by country, city and restaurant."""
    return sales_reports.revenue_rollup(read_table(spark, tables, "receipts"))


def franchise_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each franchise's net revenue month over month."""
    return sales_reports.compute_monthly_revenue(read_table(spark, tables, "receipts"))


def rolling_weekly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily and rolling seven-day order counts and net revenue per restaurant."""
    return sales_reports.compute_rolling_revenue(read_table(spark, tables, "receipts"))


def hourly_order_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count each franchise's orders by size, weekday and hour for staff planning."""
    return sales_reports.compute_hourly_order_mix(read_table(spark, tables, "receipts"))


def unusual_restaurant_days(spark: SparkSession, tables: str) -> DataFrame:
    """Find days whose order count is an outlier for the restaurant and weekday."""
    return sales_reports.find_outlier_days(read_table(spark, tables, "receipts"))


def approx_distinct_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate monthly and overall distinct receipt counts per country."""
    return estimates.distinct_receipts(read_table(spark, tables, "receipts"))


def approx_net_cost_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of net cost for each franchise and order size."""
    return estimates.estimate_net_cost_quantiles(read_table(spark, tables, "receipts"))


def top_promo_restaurants(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three restaurants per city by promotion order count."""
    return promo_reports.get_top_restaurants(
        *read_tables(spark, tables, "receipts", "weather")
    )


def orders_by_temperature_band(spark: SparkSession, tables: str) -> DataFrame:
    """Compute order mix and mean net cost by country and five-degree temperature band."""
    return promo_reports.aggregate_by_temperature_band(
        *read_tables(spark, tables, "receipts", "weather")
    )


def promo_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Report the rows, restaurant-days and revenue that each threshold from 15 to 35 degrees would flag."""
    return promo_reports.sweep_thresholds(
        *read_tables(spark, tables, "receipts", "weather")
    )


def promo_day_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each restaurant's mean order count on promotion and non-promotion days."""
    return promo_reports.compare_promo_days(
        *read_tables(spark, tables, "receipts", "weather")
    )


def promo_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Find streaks of consecutive promotion days per grid cell and count the receipts in each."""
    return promo_reports.find_promo_streaks(
        *read_tables(spark, tables, "receipts", "weather")
    )
