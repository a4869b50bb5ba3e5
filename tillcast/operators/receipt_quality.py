"""Data quality checks and deduplication for receipts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, xxhash64

from tillcast.functions.geo import grid_cell_columns, is_valid_coordinate
from tillcast.functions.numbers import weighted_mode, total
from tillcast.key_filters import build_duplicate_key_filter, split_by_filter
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import LONG, LOCATION_KEY, RECEIPTS, RESTAURANT_COLUMN

_NAME_COLUMNS = ("franchise_id", "franchise_name", "country", "city")


def build_failure_conditions() -> dict[str, Column]:
    """Map each check name to a non-null boolean column that is true when a receipt fails the check."""
    lat, lng = col("lat"), col("lng")
    pass_conditions = {
        "missing_time": col("date_time").isNotNull(),
        "missing_receipt_id": col("receipt_id").isNotNull(),
        "bad_position": is_valid_coordinate(lat, lng) & ((lat != 0) | (lng != 0)),
        "bad_cost": col("total_cost") >= 0,
        "bad_discount": col("discount").between(0, 1),
        "bad_items": col("items_count") > 0,
    }
    return {
        check: ~passed.eqNullSafe(True) for check, passed in pass_conditions.items()
    }


def build_quality_report(receipts: DataFrame) -> DataFrame:
    """Count the rows per restaurant that fail each check, pass all checks, or duplicate another row."""
    failure_conditions = build_failure_conditions()
    row_count = col("count")
    distinct_rows = receipts.groupBy(*RECEIPTS.names).count()
    return distinct_rows.groupBy(RESTAURANT_COLUMN).agg(
        F.sum(row_count).alias("receipt_rows"),
        *(
            total(when(failed, row_count)).alias(check)
            for check, failed in failure_conditions.items()
        ),
        total(when(~reduce(or_, failure_conditions.values()), row_count)).alias(
            "passed_rows"
        ),
        F.sum(row_count - 1).alias("repeated_rows"),
    )


def sale_hash() -> Column:
    """Hash ``receipt_id``, or the full row if it is null, so that all versions of a sale share a key."""
    return when(col("receipt_id").isNull(), xxhash64(*RECEIPTS.names)).otherwise(
        xxhash64("receipt_id")
    )


def get_latest_versions(receipts: DataFrame) -> DataFrame:
    """Deduplicate by ``receipt_id``, keeping the row with the highest ``id`` and the input row count as ``copies``.

    Ties are broken by the greatest remaining values in column order, with nulls lowest. Rows with a null
    ``receipt_id`` are merged only with exact duplicates, which also avoids skew on the null key.

    Nearly all sales have a single row. These are identified by hash and skip the sort and shuffle. The trade-off is
    that ``receipts`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    duplicate_candidates, unique_rows = split_by_filter(
        receipts, sale_hash(), build_duplicate_key_filter(receipts, sale_hash())
    )
    row_struct = struct(*RECEIPTS.names)
    versions = duplicate_candidates.groupBy(
        "receipt_id", when(col("receipt_id").isNull(), row_struct).alias("unnumbered")
    )
    latest = versions.agg(
        F.max(row_struct).alias("latest"), count("*").alias("copies")
    ).select("latest.*", "copies")
    return latest.unionByName(
        unique_rows.select(*RECEIPTS.names, lit(1).cast(LONG).alias("copies"))
    )


def build_restaurant_directory(
    receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one record per restaurant from the most frequent names and grid cell on its receipts.

    The mode of each attribute is computed independently, ignoring nulls and breaking ties by lowest value.
    """
    snapped_receipts = receipts.filter(col(RESTAURANT_COLUMN).isNotNull()).withColumns(
        grid_cell_columns(rules.decimals)
    )
    variants = snapped_receipts.groupBy(
        RESTAURANT_COLUMN, *_NAME_COLUMNS, *LOCATION_KEY
    ).agg(
        count("*").alias("votes"),
        F.min("date_time").alias("first_sale"),
        F.max("date_time").alias("last_sale"),
    )
    has_position = col("lat").isNotNull() & col("lng").isNotNull()
    variants = variants.withColumn("cell", when(has_position, struct(*LOCATION_KEY)))

    # In each grouping set one attribute is counted and the others are null.
    attributes = (*_NAME_COLUMNS, "cell")
    sale_time_aggs = [
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    ]
    by_attribute = variants.groupingSets(
        [(RESTAURANT_COLUMN, name) for name in attributes],
        RESTAURANT_COLUMN,
        *attributes,
    )
    value_counts = by_attribute.agg(F.sum("votes").alias("votes"), *sale_time_aggs)
    records = value_counts.groupBy(RESTAURANT_COLUMN).agg(
        *(weighted_mode(name, "votes").alias(name) for name in attributes),
        *sale_time_aggs,
        count("cell").alias("cell_count"),
        expr(f"sum(votes) div {len(attributes)}").alias("receipt_rows"),
    )
    return records.select(
        RESTAURANT_COLUMN,
        *_NAME_COLUMNS,
        "cell.*",
        "first_sale",
        "last_sale",
        "cell_count",
        "receipt_rows",
    )
