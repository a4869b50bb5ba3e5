"""Year-end settlement: one row per sale with its final promotion flag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.functions.orders import net_cost, order_size, promo_applies
from tillcast.joins import salted_join
from tillcast.operators import placing
from tillcast.operators.corrections import corrected_receipts, split_conflict_candidates
from tillcast.operators.receipt_quality import get_latest_versions
from tillcast.operators.receipt_repair import repair_positions
from tillcast.operators.revisions import apply_weather_revisions
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import LOCATION_KEY, LOCATION_DAY_KEY, RESTAURANT_COLUMN
from tillcast.sources.parquet_files import write_parquet
from tillcast.sources.workspace import materialize, temporary_results

_IDENTITY_COLUMNS = ("id", "receipt_id", RESTAURANT_COLUMN)


def settle_sales(
    receipts: DataFrame,
    corrections: DataFrame,
    weather: DataFrame,
    revisions: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the table at ``path`` with the year's settled sales, and return it.

    Receipts from all years are corrected, deduplicated by receipt number and assigned to their restaurant's
    grid cell. Those in the target year are then left-joined to the maximum revised temperature for their date
    and cell, so the weather join neither duplicates nor drops sales.
    """
    order_cols = net_cost().alias("real_total_cost"), order_size().alias("order_size")
    final_weather = apply_weather_revisions(
        placing.filter_weather_by_year(weather, rules),
        placing.filter_weather_by_year(revisions, rules),
    )
    daily_highs = placing.daily_highs(final_weather, rules).select(
        *LOCATION_DAY_KEY, col("max_tmpr_c").alias("avg_tmpr_c")
    )
    with temporary_results():
        conflict_candidates, conflict_free = split_conflict_candidates(
            receipts, corrections
        )
        corrected = materialize(
            corrected_receipts(conflict_candidates, corrections), "corrected-receipts"
        )
        cleaned = conflict_free.unionByName(
            get_latest_versions(corrected).drop("copies")
        )
        cleaned = materialize(
            cleaned.select(*_IDENTITY_COLUMNS, "date_time", *LOCATION_KEY, *order_cols),
            "cleaned-receipts",
        )
        sales = placing.sales(repair_positions(cleaned, rules), rules)
        sales = sales.select(
            *_IDENTITY_COLUMNS, "date", *LOCATION_KEY, "real_total_cost", "order_size"
        )
        sales_with_weather = salted_join(sales, daily_highs, LOCATION_DAY_KEY, "left")
        return write_parquet(
            sales_with_weather.withColumn(
                "promo_cold_drinks", promo_applies(rules=rules)
            ),
            path,
        )
