"""Apply weather revisions and measure their impact on the promotion.

The *current weather* table has one row per station and day. Each row also records the revision that set its
reading and whether the key existed in the original data, so later revisions can be merged in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tillcast.functions.orders import promo_applies
from tillcast.joins import null_safe_join, union_by_name
from tillcast.operators import placing
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import (
    BOOLEAN,
    LONG,
    LOCATION_DAY_KEY,
    STATION_DAY_KEY,
    TIMESTAMP_NTZ,
    WEATHER,
    build_schema,
)

CURRENT_WEATHER = build_schema(
    WEATHER, revision_id=LONG, issued_at=TIMESTAMP_NTZ, in_original=BOOLEAN
)


def to_original_versions(weather: DataFrame) -> DataFrame:
    """Return the maximum reading per station and valid day as a base version that any revision supersedes."""
    daily_highs = (
        placing.parse_valid_weather(weather)
        .groupBy(*STATION_DAY_KEY)
        .agg(F.max("avg_tmpr_c").alias("avg_tmpr_c"))
    )
    return daily_highs.withColumn("in_original", lit(True)).to(CURRENT_WEATHER)


def to_revised_versions(revisions: DataFrame) -> DataFrame:
    """Convert batch or streaming revisions to version records, dropping rows with an invalid key."""
    return (
        placing.parse_valid_weather(revisions)
        .withColumn("in_original", lit(False))
        .to(CURRENT_WEATHER)
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently issued version per station and day, breaking ties by highest ``revision_id``."""
    latest = F.max(struct("issued_at", "revision_id", "avg_tmpr_c"))
    merged = versions.groupBy(*STATION_DAY_KEY).agg(
        latest.alias("latest"), bool_or("in_original").alias("in_original")
    )
    return merged.select(*STATION_DAY_KEY, "latest.*", "in_original").select(
        *CURRENT_WEATHER.names
    )


def with_origin(current_weather: DataFrame) -> DataFrame:
    """Select the weather output columns and add ``origin``: ``original``, ``updated`` or ``inserted``."""
    origin = when(col("revision_id").isNull(), "original").when(
        col("in_original"), "updated"
    )
    return current_weather.select(
        *WEATHER.names, "revision_id", origin.otherwise("inserted").alias("origin")
    )


def apply_weather_revisions(weather: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revisions into the weather data, returning one reading per station and day."""
    unrevised = to_original_versions(weather).join(
        revisions.select(*STATION_DAY_KEY).distinct(), list(STATION_DAY_KEY), "anti"
    )
    return unrevised.unionByName(
        get_latest_versions(to_revised_versions(revisions))
    ).select(*WEATHER.names)


def find_reversed_promotions(
    receipts: DataFrame,
    weather: DataFrame,
    revisions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the year's cells and dates where revisions flip the promotion flag, with their receipt counts."""
    temperature = col("avg_tmpr_c")
    latest_revisions = get_latest_versions(
        to_revised_versions(placing.filter_weather_by_year(revisions, rules))
    )
    revised_keys = latest_revisions.select(*STATION_DAY_KEY, lit(True).alias("revised"))
    originals = null_safe_join(
        placing.filter_weather_by_year(weather, rules),
        revised_keys,
        STATION_DAY_KEY,
        "left",
    ).select(
        *STATION_DAY_KEY,
        temperature.alias("old"),
        when(col("revised").isNull(), temperature).alias("new")
    )
    all_readings = union_by_name(
        [originals, latest_revisions.select(*STATION_DAY_KEY, temperature.alias("new"))]
    )
    by_cell_day = placing.snap_weather_to_grid(all_readings, rules).groupBy(
        *LOCATION_DAY_KEY
    )
    daily_highs = by_cell_day.agg(
        F.max("old").alias("old_tmpr_c"), F.max("new").alias("new_tmpr_c")
    )
    flagged = daily_highs.withColumn(
        "promo_cold_drinks", promo_applies("new_tmpr_c", rules)
    )
    reversed_promos = flagged.filter(
        col("promo_cold_drinks") != promo_applies("old_tmpr_c", rules)
    )
    receipt_counts = placing.count_receipts_per_cell_day(
        placing.filter_receipts_by_year(receipts, rules), rules
    )
    return null_safe_join(
        reversed_promos, receipt_counts, LOCATION_DAY_KEY, "left"
    ).fillna({"receipt_rows": 0})
