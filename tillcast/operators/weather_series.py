"""Gap filling and quality checks for per-location temperature time series.

Readings are aggregated to one row per cell and day before any window is applied, so window partition size is
bounded by the number of days, regardless of how many readings a location has.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    percentile,
    sequence,
    when,
    zeroifnull,
)

from tillcast.functions.dates import date_key_in_period
from tillcast.functions.geo import grid_cell_columns
from tillcast.functions.orders import promo_applies
from tillcast.joins import null_safe_join, salted_join, union_by_name
from tillcast.operators import placing
from tillcast.operators.enrichment import MEAN_DECIMALS
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import LOCATION_KEY, LOCATION_DAY_KEY
from tillcast.sources.workspace import materialize

_DEVIATION_DECIMALS = 6


def last_known_weather(
    receipts: DataFrame,
    weather: DataFrame,
    max_age_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Left join each of the year's receipts to its cell's latest daily high, up to ``max_age_days`` old.

    Daily highs are forward-filled until the next reading or the age limit, which turns the as-of join into
    an equi-join with at most one match per receipt.
    """
    lookback_start = date(rules.year, 1, 1) - timedelta(days=max_age_days)
    in_period = date_key_in_period(
        col("wthr_date"), lookback_start, date(rules.year + 1, 1, 1)
    )
    daily_highs = placing.daily_highs(weather.filter(in_period), rules)
    days_to_next = datediff(
        lead("date").over(Window.partitionBy(*LOCATION_KEY).orderBy("date")), "date"
    )
    with_max_age = daily_highs.withColumn(
        "last_age", least(days_to_next - 1, lit(max_age_days))
    )
    forward_filled = with_max_age.select(
        *LOCATION_KEY,
        col("date").alias("weather_date"),
        explode(sequence(lit(0), "last_age")).alias("age_days"),
        col("max_tmpr_c").alias("avg_tmpr_c"),
    ).withColumn("date", date_add("weather_date", "age_days"))

    sales = placing.sales(receipts, rules).select("id", "receipt_id", *LOCATION_DAY_KEY)
    joined = salted_join(sales, forward_filled, LOCATION_DAY_KEY, "left").drop(
        *LOCATION_KEY
    )
    return joined.withColumn("promo_cold_drinks", promo_applies(rules=rules))


def fill_gaps(weather: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each cell's mean temperature for every day from its first to its last reading of the year.

    Missing days are linearly interpolated between the nearest observed days and have ``readings`` set to 0.
    """
    cell_readings = placing.readings(
        placing.filter_weather_by_year(weather, rules)
    ).withColumns(grid_cell_columns(rules.decimals))
    daily = cell_readings.groupBy(*LOCATION_DAY_KEY).agg(
        count("*").alias("readings"), avg("avg_tmpr_c").alias("mean")
    )
    window = Window.partitionBy(*LOCATION_KEY).orderBy("date")
    mean = col("mean")
    span = col("span")
    step = col("step")
    segments = daily.withColumns(
        {
            "span": coalesce(datediff(lead("date").over(window), "date"), lit(1)),
            "rise": coalesce(lead(mean).over(window), mean) - mean,
        }
    )
    return segments.withColumn("step", explode(sequence(lit(0), span - 1))).select(
        *LOCATION_KEY,
        date_add("date", step).alias("date"),
        when(step == 0, col("readings")).otherwise(0).alias("readings"),
        F.round(mean + col("rise") * step / span, MEAN_DECIMALS).alias("avg_tmpr_c"),
    )


def find_outlier_readings(
    weather: DataFrame,
    tolerance_c: float = 8.0,
    min_readings: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find readings more than ``tolerance_c`` from the exact median for their one-degree area and day.

    The median is computed from a histogram of distinct temperatures, so the aggregation state is bounded by
    sensor resolution rather than by the number of stations.
    """
    area_day_key = ("date", "area_lat", "area_lng")
    readings = placing.readings(weather).withColumns(
        {f"area_{name}": coord for name, coord in grid_cell_columns(0).items()}
    )
    histogram = readings.groupBy(*area_day_key, "avg_tmpr_c").count()
    area_stats = histogram.groupBy(*area_day_key).agg(
        F.sum("count").alias("area_readings"),
        percentile("avg_tmpr_c", 0.5, col("count")).alias("area_median"),
        F.min("avg_tmpr_c").alias("lowest"),
        F.max("avg_tmpr_c").alias("highest"),
    )

    def deviation(temperature_col: str) -> Column:
        return F.round(col(temperature_col) - col("area_median"), _DEVIATION_DECIMALS)

    # Few areas contain an outlier, so filter to those before joining back to the readings.
    has_outlier = (deviation("highest") > tolerance_c) | (
        deviation("lowest") < -tolerance_c
    )
    outlier_areas = materialize(
        area_stats.filter((col("area_readings") >= min_readings) & has_outlier),
        "doubtful-areas",
    )
    scored = null_safe_join(readings, outlier_areas, area_day_key).select(
        *LOCATION_DAY_KEY,
        "avg_tmpr_c",
        "area_readings",
        "area_median",
        deviation("avg_tmpr_c").alias("deviation"),
        (
            promo_applies("avg_tmpr_c", rules) != promo_applies("area_median", rules)
        ).alias("flips_promo"),
    )
    return scored.filter(F.abs("deviation") > tolerance_c)


def compute_station_reliability(weather: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute reporting coverage and data quality metrics for each station.

    A station is identified by its exact coordinates. ``coverage`` is the fraction of days with a reading between
    its first and last. Of the reported days, ``suspect_days`` counts those with an outlier (see
    :func:`find_outlier_readings`) and ``revised_days`` counts those that were later revised.
    """
    dfs_by_flag = {
        "reported": placing.readings(weather),
        "suspect": find_outlier_readings(weather),
        "revised": placing.parse_valid_weather(revisions),
    }
    flagged = union_by_name(
        df.select(*LOCATION_DAY_KEY, lit(True).alias(flag))
        for flag, df in dfs_by_flag.items()
    )
    daily_flags = flagged.groupBy(*LOCATION_DAY_KEY).agg(
        *(bool_or(flag).alias(flag) for flag in dfs_by_flag)
    )
    outage_days = (
        datediff(
            "date", lag("date").over(Window.partitionBy(*LOCATION_KEY).orderBy("date"))
        )
        - 1
    )
    return (
        daily_flags.filter("reported")
        .withColumn("outage", outage_days)
        .groupBy(*LOCATION_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("reported_days"),
            (count("*") / (datediff(F.max("date"), F.min("date")) + 1)).alias(
                "coverage"
            ),
            zeroifnull(F.max("outage")).alias("longest_outage_days"),
            count("suspect").alias("suspect_days"),
            count("revised").alias("revised_days"),
        )
    )
