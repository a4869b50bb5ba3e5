"""Plans for weather join audits, alternative matching strategies and weather data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import (
    enrichment,
    match_audit,
    nearest_station,
    regions,
    weather_series,
)
from tillcast.sources.tables import read_table, read_tables


def enrichment_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows at each enrichment stage to show where receipts are dropped or duplicated."""
    return match_audit.compute_enrichment_funnel(
        *read_tables(spark, tables, "receipts", "weather")
    )


def dropped_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """List the receipts dropped during enrichment, with the reason for each."""
    return match_audit.find_dropped_receipts(
        *read_tables(spark, tables, "receipts", "weather")
    )


def weather_fanout_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find cells and dates with multiple readings, and count the extra rows caused by join fan-out."""
    return match_audit.find_weather_fanout(
        *read_tables(spark, tables, "receipts", "weather")
    )


def grid_precision_match_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compare receipt match rates and join fan-out at grid precisions of one to four decimal places."""
    return match_audit.compute_match_rates(
        *read_tables(spark, tables, "receipts", "weather")
    )


def enrich_with_mean_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich receipts with the mean temperature per cell and day to avoid join fan-out."""
    receipts, weather = read_tables(spark, tables, "receipts", "weather")
    return enrichment.enrich_receipts(
        receipts, enrichment.aggregate_mean_weather(weather)
    )


def nearest_weather_match(spark: SparkSession, tables: str) -> DataFrame:
    """Join each receipt to the same-day reading from the nearest station within 10 km, across cell boundaries."""
    return nearest_station.join_nearest_readings(
        *read_tables(spark, tables, "receipts", "weather")
    )


def last_known_weather_match(spark: SparkSession, tables: str) -> DataFrame:
    """Set each receipt's promotion flag from its cell's latest reading within a seven-day lookback."""
    return weather_series.last_known_weather(
        *read_tables(spark, tables, "receipts", "weather")
    )


def weather_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Build a daily temperature series for each cell, interpolating missing days."""
    return weather_series.fill_gaps(read_table(spark, tables, "weather"))


def suspect_weather_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Find outlier readings relative to their area's median, and report whether they flip the promotion flag."""
    return weather_series.find_outlier_readings(read_table(spark, tables, "weather"))


def station_reliability(spark: SparkSession, tables: str) -> DataFrame:
    """Report each weather station's coverage, longest outage, and number of outlier and revised days."""
    return weather_series.compute_station_reliability(
        *read_tables(spark, tables, "weather", "weather_revisions")
    )


def warm_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Group each day's adjacent warm cells into regions that a single campaign can cover."""
    return regions.warm_regions(read_table(spark, tables, "weather"))
