"""Plans that fit and apply a model in a single run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import (
    anomalies,
    controls,
    demand,
    order_size,
    promo_effect,
    promo_forecast,
    segments,
)
from tillcast.rules import DEFAULT_RULES
from tillcast.sources.tables import read_table, read_tables

_AUGUST_START = date(DEFAULT_RULES.year, 8, 1)
_OCTOBER_START = date(DEFAULT_RULES.year, 10, 1)


def order_mix_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster restaurants into four segments by order size distribution."""
    return segments.segment_restaurants(read_table(spark, tables, "receipts"))


def temperature_demand_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear regression of daily orders on temperature for each restaurant."""
    return demand.fit_temperature_regression(
        *read_tables(spark, tables, "receipts", "weather")
    )


def forecast_daily_orders(
    spark: SparkSession, tables: str, cutoff: date = _OCTOBER_START
) -> DataFrame:
    """Forecast daily orders per restaurant from ``cutoff`` onward using history, weekday and temperature."""
    return demand.forecast_orders(
        *read_tables(spark, tables, "receipts", "weather"), cutoff
    )


def impute_order_size(
    spark: SparkSession, tables: str, cutoff: date = _OCTOBER_START
) -> DataFrame:
    """Impute sizes for Erroneous orders, and predict sizes for all orders from ``cutoff`` onward for validation."""
    return order_size.impute_sizes(read_table(spark, tables, "receipts"), cutoff)


def forecast_promo_days(
    spark: SparkSession, tables: str, cutoff: date = _AUGUST_START
) -> DataFrame:
    """Forecast the next-day probability of promotion weather per grid cell from ``cutoff`` onward."""
    return promo_forecast.forecast_promotion(
        read_table(spark, tables, "weather"), cutoff
    )


def score_receipt_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Score and rank each receipt by how anomalous its cost, discount, size and hour are for its restaurant."""
    return anomalies.score_receipts(read_table(spark, tables, "receipts"))


def promo_causal_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the promotion's causal effect on orders per franchise, with 95% confidence intervals."""
    return promo_effect.estimate_promotion_effects(
        *read_tables(spark, tables, "receipts", "weather")
    )


def match_control_restaurants(
    spark: SparkSession, tables: str, min_shared_days: int = 28
) -> DataFrame:
    """Match each restaurant to the three in its franchise with the most closely correlated daily orders."""
    return controls.match_controls(
        read_table(spark, tables, "receipts"), min_shared_days=min_shared_days
    )
