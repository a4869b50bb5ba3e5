"""Audits of dropped receipts and fan-out in the weather join.

Join cardinality is computed as receipt count times reading count per date and cell, without a row-level join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from tillcast.functions.dates import in_year, date_key_has_year_prefix, unpack_date
from tillcast.functions.geo import grid_cell_columns
from tillcast.functions.numbers import total
from tillcast.functions.orders import promo_applies
from tillcast.joins import null_safe_join, repartition_and_group
from tillcast.operators import placing
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import LOCATION_KEY, LOCATION_DAY_KEY, RESTAURANT_COLUMN


def compute_enrichment_funnel(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ``row_count`` at each of the seven enrichment stages in a single pass over each table."""
    date_key = col("wthr_date")
    temperature = col("avg_tmpr_c")
    receipt_side = placing.with_receipt_date(receipts).select(
        *LOCATION_DAY_KEY,
        in_year(col("date_time"), rules.year).alias("of_year"),
        lit(True).alias("receipt"),
    )
    weather_side = weather.withColumn("date", unpack_date(date_key)).select(
        *LOCATION_DAY_KEY,
        date_key_has_year_prefix(date_key, rules.year).alias("of_year"),
        lit(True).alias("reading"),
        temperature,
    )
    combined = receipt_side.unionByName(
        weather_side, allowMissingColumns=True
    ).withColumns(grid_cell_columns(rules.decimals))
    cell_days = combined.groupBy(*LOCATION_DAY_KEY, "of_year").agg(
        count("receipt").alias("receipts"),
        count("reading").alias("readings"),
        count_if(temperature > rules.min_temperature).alias("kept"),
        count_if(temperature > rules.promo_temperature).alias("warm"),
    )

    is_in_year = col("of_year")
    has_join_key = (
        col("date").isNotNull() & col("lat").isNotNull() & col("lng").isNotNull()
    )
    joinable_count = when(is_in_year & has_join_key, col("receipts"))
    stages = {
        "receipts": col("receipts"),
        f"receipts_{rules.year}": when(is_in_year, col("receipts")),
        "weather": col("readings"),
        f"weather_{rules.year}": when(is_in_year, col("readings")),
        "joined": joinable_count * col("readings"),
        "above_zero": joinable_count * col("kept"),
        "promo": joinable_count * col("warm"),
    }
    stage_counts = cell_days.agg(
        *(total(row_count).alias(stage) for stage, row_count in stages.items())
    )
    stage_no = array_position(lit(list(stages)), col("stage")).cast("int")
    return stage_counts.unpivot([], list(stages), "stage", "row_count").select(
        stage_no.alias("stage_no"), "*"
    )


def find_dropped_receipts(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the receipts dropped by the enrichment, each with the first ``reason`` that applies."""
    cell_days = (
        placing.snap_weather_to_grid(
            placing.filter_weather_by_year(weather, rules), rules
        )
        .groupBy(*LOCATION_DAY_KEY)
        .agg(count("*").alias("weather_rows"), F.max("avg_tmpr_c").alias("high"))
    )
    snapped_receipts = placing.placed_receipts(
        receipts.withColumn("position", struct(*LOCATION_KEY)), rules
    )
    sale_time = col("date_time")
    daily_high = col("high")
    reason = (
        when(sale_time.isNull(), "no_time")
        .when(~in_year(sale_time, rules.year), "other_year")
        .when(
            col("position.lat").isNull() | col("position.lng").isNull(), "no_position"
        )
        .when(col("weather_rows").isNull(), "no_weather")
        .when(daily_high.isNull(), "no_temperature")
        .when(daily_high <= rules.min_temperature, "too_cold")
    )
    with_reason = null_safe_join(
        snapped_receipts, cell_days, LOCATION_DAY_KEY, "left"
    ).select(
        "id",
        "receipt_id",
        RESTAURANT_COLUMN,
        "date_time",
        "position.*",
        "total_cost",
        reason.alias("reason"),
    )
    return with_reason.filter(col("reason").isNotNull())


def find_weather_fanout(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find dates and cells with multiple readings, and count the ``surplus_rows`` caused by the join fan-out."""
    station_readings = placing.get_enrichment_weather(
        weather.withColumn("station", struct(*LOCATION_KEY)), rules
    )
    cell_days = station_readings.groupBy(*LOCATION_DAY_KEY).agg(
        count("*").alias("readings"),
        count_distinct("station").alias("stations"),
        F.min("avg_tmpr_c").alias("min_tmpr_c"),
        F.max("avg_tmpr_c").alias("max_tmpr_c"),
    )
    has_promo_conflict = promo_applies("max_tmpr_c", rules) & ~promo_applies(
        "min_tmpr_c", rules
    )
    fanout_cell_days = cell_days.filter(col("readings") > 1).withColumn(
        "promo_conflict", has_promo_conflict
    )
    receipt_counts = placing.count_receipts_per_cell_day(
        placing.filter_receipts_by_year(receipts, rules), rules
    )
    joined = null_safe_join(
        fanout_cell_days, receipt_counts, LOCATION_DAY_KEY, "left"
    ).fillna({"receipt_rows": 0})
    return joined.withColumn(
        "surplus_rows", col("receipt_rows") * (col("readings") - 1)
    )


def compute_match_rates(
    receipts: DataFrame,
    weather: DataFrame,
    precisions: Sequence[int] = (1, 2, 3, 4),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the weather join's match rate and output row count at each coordinate precision (``decimals``).

    Both tables are pre-aggregated by exact position, so only the counts are replicated for each precision.
    """
    receipt_side = placing.with_receipt_date(
        placing.filter_receipts_by_year(receipts, rules)
    )
    weather_side = placing.parse_valid_weather(
        placing.filter_weather_by_year(weather, rules)
    )
    count_aggs = [
        F.sum("receipts").alias("receipts"),
        F.sum("readings").alias("readings"),
    ]
    max_positions = (
        receipt_side.count() + placing.filter_weather_by_year(weather, rules).count()
    )
    tagged_receipts = receipt_side.selectExpr(
        *LOCATION_DAY_KEY, "1 AS receipts", "0 AS readings"
    )
    tagged_readings = weather_side.selectExpr(
        *LOCATION_DAY_KEY, "0 AS receipts", "1 AS readings"
    )
    # Salt the grouping key with the input partition id so a hot position does not end up in a single task.
    combined = tagged_receipts.unionByName(tagged_readings).withColumn(
        "split", spark_partition_id()
    )
    position_counts = repartition_and_group(
        combined, (*LOCATION_DAY_KEY, "split"), max_positions
    ).agg(*count_aggs)
    cell_structs = [
        struct(
            lit(decimals).alias("decimals"),
            *(
                column.alias(name)
                for name, column in grid_cell_columns(decimals).items()
            ),
        )
        for decimals in precisions
    ]
    counts_by_precision = position_counts.select(
        "date", "receipts", "readings", inline(array(*cell_structs))
    )
    max_cells = max_positions * len(precisions)
    cell_days = repartition_and_group(
        counts_by_precision, ("decimals", *LOCATION_DAY_KEY), max_cells
    ).agg(*count_aggs)

    # Report every precision, even when the input is empty.
    all_precisions = receipts.sparkSession.range(1).select(
        explode(lit(list(precisions))).alias("decimals")
    )
    receipt_count = col("receipts")
    reading_count = col("readings")
    match_counts = (
        cell_days.unionByName(all_precisions, allowMissingColumns=True)
        .groupBy("decimals")
        .agg(
            total(receipt_count).alias("receipt_rows"),
            total(when(reading_count > 0, receipt_count)).alias("matched_receipts"),
            total(when(reading_count > 1, receipt_count)).alias("multiplied_receipts"),
            total(receipt_count * reading_count).alias("joined_rows"),
        )
    )
    return match_counts.withColumn(
        "match_rate", try_divide("matched_receipts", "receipt_rows")
    )
