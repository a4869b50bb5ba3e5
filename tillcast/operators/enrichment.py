"""Enrich receipts with weather, net cost, order size and daily statistics, and flag promotions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, nullif, when, xxhash64

from tillcast.functions.geo import grid_cell_columns
from tillcast.functions.orders import (
    largest_size_sold,
    net_cost,
    order_size,
    promo_applies,
)
from tillcast.joins import null_safe_join
from tillcast.operators.order_stats import count_matched_orders
from tillcast.operators.placing import get_enrichment_weather, sales
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import (
    ENRICHED,
    LOCATION_KEY,
    LOCATION_DAY_KEY,
    PROMOTIONS,
    RECEIPTS,
    RESTAURANT_COLUMN,
    SIZE_COLUMNS,
    STRING,
)

MEAN_DECIMALS = 9


def match_weather(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the year's receipts, on date and grid cell, to weather rows that pass the temperature filter.

    Adds ``real_total_cost`` and ``order_size``. Duplicate keys on either side cause fan-out, and unmatched
    receipts are dropped. ``receipts`` may be a streaming DataFrame.
    """
    return _with_net_cost_and_size(
        null_safe_join(
            sales(receipts, rules),
            get_enrichment_weather(weather, rules),
            LOCATION_DAY_KEY,
        )
    )


def enrich_receipts(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the :func:`match_weather` rows with their restaurant's daily order counts, in the ``ENRICHED`` schema.

    Empty strings are treated as null, consistent with the CSV files used to exchange these rows. Rows without
    a restaurant are kept, with null statistics.

    The joined columns depend only on restaurant, date and grid cell. Weather and statistics are combined at
    that grain first, so the full rows and the weather each go through one join and at most one shuffle.
    """
    # Receipts without coordinates cannot match any weather, so drop them before the shuffle.
    receipts = _empty_strings_to_null(receipts.dropna(subset=LOCATION_KEY))
    enrichment_lookup = _with_daily_totals(
        count_matched_orders(receipts, weather, rules, by_reading=True)
    )
    enriched = null_safe_join(
        sales(receipts, rules),
        enrichment_lookup,
        (RESTAURANT_COLUMN, *LOCATION_DAY_KEY),
    )
    return _with_net_cost_and_size(_with_order_type_label(enriched)).select(
        *ENRICHED.names
    )


def aggregate_mean_weather(
    weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate weather to one mean temperature per day and grid cell to prevent join fan-out."""
    by_location_day = weather.withColumns(grid_cell_columns(rules.decimals)).groupBy(
        "wthr_date", "lat", "lng"
    )
    means = by_location_day.agg(
        F.round(avg("avg_tmpr_c"), MEAN_DECIMALS).alias("avg_tmpr_c")
    )
    return means.filter(col("avg_tmpr_c").isNotNull())


def flag_promotions(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the promotion flag to batch or streaming enriched rows and map them to the ``PROMOTIONS`` schema by name."""
    flagged = enriched.withColumn("promo_cold_drinks", promo_applies(rules=rules))
    return flagged.withColumnsRenamed(SIZE_COLUMNS).to(PROMOTIONS)


def _with_net_cost_and_size(receipts: DataFrame) -> DataFrame:
    return receipts.withColumns(
        {"real_total_cost": net_cost(), "order_size": order_size()}
    )


def _with_daily_totals(cell_counts: DataFrame) -> DataFrame:
    """Sum counts per restaurant and date across its few cells and readings. Null restaurants are salted by cell."""
    has_restaurant = col(RESTAURANT_COLUMN).isNotNull()
    daily_window = Window.partitionBy(RESTAURANT_COLUMN, "date", "apart")
    totals = {
        name: when(has_restaurant, F.sum(name).over(daily_window))
        for name in SIZE_COLUMNS.values()
    }
    return cell_counts.withColumn(
        "apart", when(~has_restaurant, xxhash64(*LOCATION_KEY))
    ).withColumns(totals)


def _with_order_type_label(totals: DataFrame) -> DataFrame:
    """Derive ``most_popular_order_type`` from a restaurant's daily totals and rename each total to its size name."""
    labelled = totals.withColumn(
        "most_popular_order_type",
        when(col(RESTAURANT_COLUMN).isNotNull(), largest_size_sold()),
    )
    return labelled.withColumnsRenamed(
        {name: size for size, name in SIZE_COLUMNS.items()}
    )


def _empty_strings_to_null(receipts: DataFrame) -> DataFrame:
    empty = lit("")
    string_columns = [field.name for field in RECEIPTS if field.dataType == STRING]
    return receipts.withColumns({name: nullif(name, empty) for name in string_columns})
