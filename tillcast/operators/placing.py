"""Normalization of receipts and weather to a shared join key: ``date`` and a grid cell in ``lat`` and ``lng``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillcast.functions.dates import in_year, to_date_key, date_key_in_year, unpack_date
from tillcast.functions.geo import grid_cell_columns
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import LOCATION_DAY_KEY


def filter_receipts_by_year(
    receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the receipts whose ``date_time`` is in ``rules.year``."""
    return receipts.filter(in_year(col("date_time"), rules.year))


def filter_weather_by_year(
    weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the weather rows whose ``wthr_date`` is in ``rules.year``."""
    return weather.filter(date_key_in_year(col("wthr_date"), rules.year))


def filter_weather_to_sales_period(
    weather: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the weather rows between the first and last sale dates in ``rules.year``, inclusive."""
    first_date, last_date = (
        with_receipt_date(filter_receipts_by_year(receipts, rules))
        .agg(F.min("date"), F.max("date"))
        .first()
    )
    return weather.filter(
        col("wthr_date").between(to_date_key(first_date), to_date_key(last_date))
        if first_date
        else lit(False)
    )


def with_receipt_date(receipts: DataFrame) -> DataFrame:
    """Add the sale ``date``, derived from ``date_time``."""
    return receipts.withColumn("date", col("date_time").cast("date"))


def placed_receipts(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the sale ``date`` and replace each receipt's coordinates with its grid cell."""
    return with_receipt_date(receipts).withColumns(grid_cell_columns(rules.decimals))


def sales(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the receipts in ``rules.year``, with a ``date`` and coordinates snapped to the grid."""
    return placed_receipts(filter_receipts_by_year(receipts, rules), rules)


def parse_valid_weather(weather: DataFrame) -> DataFrame:
    """Parse ``wthr_date`` into ``date`` and drop rows with an invalid date or missing coordinates."""
    return weather.withColumn("date", unpack_date(col("wthr_date"))).dropna(
        subset=LOCATION_DAY_KEY
    )


def snap_weather_to_grid(weather: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return valid weather rows, with a ``date`` and coordinates snapped to the grid."""
    return parse_valid_weather(weather).withColumns(grid_cell_columns(rules.decimals))


def readings(weather: DataFrame) -> DataFrame:
    """Return valid weather rows with a ``date`` and a non-null temperature, keeping the original station coordinates."""
    return parse_valid_weather(weather.filter(col("avg_tmpr_c").isNotNull()))


def filter_warmer_than(weather: DataFrame, temperature: float) -> DataFrame:
    """Return the weather rows strictly above ``temperature``."""
    return weather.filter(col("avg_tmpr_c") > temperature)


def get_enrichment_weather(
    weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return grid-snapped weather rows eligible for enrichment: in ``rules.year`` and above the minimum temperature."""
    return snap_weather_to_grid(
        filter_warmer_than(
            filter_weather_by_year(weather, rules), rules.min_temperature
        ),
        rules,
    )


def daily_highs(weather: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute ``max_tmpr_c``, the highest reading per date and grid cell."""
    snapped_readings = readings(weather).withColumns(grid_cell_columns(rules.decimals))
    return snapped_readings.groupBy(*LOCATION_DAY_KEY).agg(
        F.max("avg_tmpr_c").alias("max_tmpr_c")
    )


def get_promo_cell_days(weather: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the daily highs that exceed the promotion temperature threshold."""
    return daily_highs(filter_warmer_than(weather, rules.promo_temperature), rules)


def count_receipts_per_cell_day(
    receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count ``receipt_rows`` per date and grid cell."""
    return (
        placed_receipts(receipts, rules)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(count("*").alias("receipt_rows"))
    )
