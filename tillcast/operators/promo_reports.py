"""Sales reports on temperature and the cold-drinks promotion.

Reports on *matched rows* count a receipt once per matching weather row, as the enrichment does. They
pre-aggregate each side by date and cell and multiply the totals, which avoids a row-level join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    try_divide,
    unix_date,
    when,
)

from tillcast.functions.numbers import clamp, total
from tillcast.functions.orders import net_cost, order_size, promo_applies
from tillcast.joins import null_safe_join
from tillcast.operators import placing
from tillcast.operators.order_stats import restaurant_days
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import (
    LOCATION_KEY,
    LOCATION_DAY_KEY,
    RESTAURANT_COLUMN,
    RESTAURANT_DAY_KEY,
)


def get_top_restaurants(
    receipts: DataFrame,
    weather: DataFrame,
    top_n: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``top_n`` restaurants per city by distinct promotion orders, breaking ties by lowest id."""
    city_key = ("country", "city")
    valid_sales = placing.sales(receipts, rules).dropna(
        subset=[*city_key, RESTAURANT_COLUMN, "receipt_id"]
    )
    promo_cell_days = placing.get_promo_cell_days(
        placing.filter_weather_by_year(weather, rules), rules
    )
    restaurant_stats = (
        null_safe_join(valid_sales, promo_cell_days, LOCATION_DAY_KEY, "semi")
        .groupBy(*city_key, RESTAURANT_COLUMN)
        .agg(
            count_distinct("receipt_id").alias("promo_orders"),
            count_distinct("date").alias("promo_days"),
        )
    )
    rank = row_number().over(
        Window.partitionBy(*city_key).orderBy(desc("promo_orders"), RESTAURANT_COLUMN)
    )
    ranked = restaurant_stats.select(
        *city_key, rank.alias("place"), RESTAURANT_COLUMN, "promo_orders", "promo_days"
    )
    return ranked.filter(col("place") <= top_n)


def aggregate_by_temperature_band(
    receipts: DataFrame,
    weather: DataFrame,
    width_c: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the count, share and mean net cost of matched rows per country, temperature band and order size.

    A band is identified by ``band_top``, the smallest multiple of ``width_c`` at or above the temperature.
    """
    band_top = ceil(ceil("avg_tmpr_c") / width_c) * width_c
    group_columns = ["country", order_size().alias("order_size")]
    matched_totals = _aggregate_matched_totals(
        receipts, group_columns, weather, band_top.alias("band_top"), rules
    )
    size_stats = matched_totals.groupBy("country", "band_top", "order_size").agg(
        F.sum("rows").alias("matched_rows"),
        try_divide(F.sum("revenue"), F.sum("priced")).alias("mean_net_cost"),
    )
    share = col("matched_rows") / F.sum("matched_rows").over(
        Window.partitionBy("country", "band_top")
    )
    return size_stats.select(
        "country",
        "band_top",
        "order_size",
        "matched_rows",
        share.alias("share"),
        "mean_net_cost",
    )


def sweep_thresholds(
    receipts: DataFrame,
    weather: DataFrame,
    min_threshold: int = 15,
    max_threshold: int = 35,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute promotion coverage at each integer temperature threshold from ``min_threshold`` to ``max_threshold``.

    Each matched row is binned once, under the highest threshold it exceeds. A cumulative sum over the bins then
    gives the totals for every threshold, so adding thresholds needs no extra passes or row replication.
    """
    threshold_bin = clamp(
        ceil("avg_tmpr_c") - 1, min_threshold - 1, max_threshold
    ).alias("threshold")
    matched_totals = _aggregate_matched_totals(
        receipts, [RESTAURANT_COLUMN], weather, threshold_bin, rules
    )
    sum_aggs = [total("rows").alias("rows"), total("revenue").alias("revenue")]
    daily_totals = matched_totals.groupBy(*RESTAURANT_DAY_KEY, "threshold").agg(
        *sum_aggs
    )
    is_daily_max = col("threshold") == F.max("threshold").over(
        Window.partitionBy(*RESTAURANT_DAY_KEY)
    )
    daily_totals = daily_totals.withColumn(
        "counts_as_day", is_daily_max & col(RESTAURANT_COLUMN).isNotNull()
    )

    # The extra bin below `min_threshold` holds rows that exceed no threshold; they still count in the share's denominator.
    thresholds = receipts.sparkSession.range(
        min_threshold - 1, max_threshold + 1, numPartitions=1
    ).toDF("threshold")
    by_threshold = daily_totals.unionByName(
        thresholds, allowMissingColumns=True
    ).groupBy("threshold")
    histogram = by_threshold.agg(*sum_aggs, count_if("counts_as_day").alias("days"))
    # Only one row per threshold is left, so these windows need no partitioning.
    cumulative_window = Window.orderBy(desc("threshold"))
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    promo_rows = F.sum("rows").over(cumulative_window)
    threshold_stats = histogram.select(
        col("threshold").cast("int"),
        promo_rows.alias("promo_rows"),
        try_divide(promo_rows, F.sum("rows").over(unbounded_window)).alias(
            "promo_share"
        ),
        F.sum("days").over(cumulative_window).alias("restaurant_days"),
        F.sum("revenue").over(cumulative_window).alias("net_revenue"),
    )
    return threshold_stats.filter(col("threshold") >= min_threshold)


def compare_promo_days(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each restaurant's mean distinct orders on promotion days and on its other matched days.

    This naive comparison is confounded by the effect of temperature itself; ``tillcast.models.promo_effect``
    separates the two effects.
    """
    is_promo = promo_applies("max_tmpr_c", rules)
    orders = col("orders")
    restaurant_stats = (
        restaurant_days(receipts, weather, rules)
        .groupBy(RESTAURANT_COLUMN)
        .agg(
            count_if(is_promo).alias("promo_days"),
            count_if(~is_promo).alias("other_days"),
            avg(when(is_promo, orders)).alias("promo_orders_per_day"),
            avg(when(~is_promo, orders)).alias("other_orders_per_day"),
        )
    )
    return restaurant_stats.withColumn(
        "order_ratio", try_divide("promo_orders_per_day", "other_orders_per_day")
    )


def find_promo_streaks(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find streaks of consecutive promotion days per cell, across all years, with their receipt counts."""
    promo_cell_days = placing.get_promo_cell_days(weather, rules)
    daily_counts = null_safe_join(
        promo_cell_days,
        placing.count_receipts_per_cell_day(receipts, rules),
        LOCATION_DAY_KEY,
        "left",
    )
    # Gaps and islands: date minus row number is constant over consecutive days, so it identifies the streak.
    streak_id = unix_date("date") - row_number().over(
        Window.partitionBy(*LOCATION_KEY).orderBy("date")
    )
    by_streak = daily_counts.withColumn("run", streak_id).groupBy(*LOCATION_KEY, "run")
    return by_streak.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").cast("int").alias("day_count"),
        F.max("max_tmpr_c").alias("peak_tmpr_c"),
        total("receipt_rows").alias("receipt_rows"),
    ).drop("run")


def _aggregate_matched_totals(
    receipts: DataFrame,
    receipt_group_columns: list[Column | str],
    weather: DataFrame,
    weather_group_column: Column,
    rules: Rules,
) -> DataFrame:
    """Aggregate matched ``rows``, non-null net costs (``priced``) and net ``revenue`` by date, cell and the given columns."""
    measures = {
        "rows": count("*"),
        "priced": count(net_cost()),
        "revenue": F.sum(net_cost()),
    }
    grouped = placing.sales(receipts, rules).groupBy(
        *LOCATION_DAY_KEY, *receipt_group_columns
    )
    receipt_totals = grouped.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    reading_counts = (
        placing.get_enrichment_weather(weather, rules)
        .groupBy(*LOCATION_DAY_KEY, weather_group_column)
        .count()
    )
    return null_safe_join(receipt_totals, reading_counts, LOCATION_DAY_KEY).withColumns(
        {name: col(name) * col("count") for name in measures}
    )
