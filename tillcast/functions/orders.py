"""Price, size and promotion rules for an order."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, nullif, when

from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import SIZE_COLUMNS


def net_cost() -> Column:
    """Apply the fractional ``discount`` to ``total_cost``, returning null if either is null."""
    cost = col("total_cost")
    return cost - cost * col("discount")


def order_size_conditions() -> dict[str, Column]:
    """Map each order size to its ``items_count`` predicate: 1 is Tiny, 2-3 Small, 4-10 Medium and over 10 Large."""
    items_count = col("items_count")
    return {
        "Erroneous": items_count.isNull() | (items_count <= 0),
        "Tiny": items_count == 1,
        "Small": items_count.between(2, 3),
        "Medium": items_count.between(4, 10),
        "Large": items_count > 10,
    }


def order_size() -> Column:
    """Return the order's size label."""
    return coalesce(
        *(when(cond, size) for size, cond in order_size_conditions().items())
    )


def order_size_counts() -> list[Column]:
    """Return aggregates that count the orders of each size, ignoring rows with a null ``receipt_id``."""
    is_order = col("receipt_id").isNotNull()
    return [
        count_if(is_order & cond).alias(SIZE_COLUMNS[size])
        for size, cond in order_size_conditions().items()
    ]


def largest_size_sold() -> Column:
    """Return the largest size with a positive count, defaulting to Erroneous.

    The output column is named ``most_popular_order_type``, but it does not reflect frequency. For that, use
    :func:`most_frequent_size`.
    """
    sizes_sold = [
        when(col(count_col) > 0, size)
        for size, count_col in reversed(SIZE_COLUMNS.items())
    ]
    return coalesce(*sizes_sold, lit("Erroneous"))


def most_frequent_size() -> Column:
    """Return the size with the highest count, or null if all counts are 0. Ties go to the larger size."""
    max_count = nullif(greatest(*SIZE_COLUMNS.values()), lit(0))
    return coalesce(
        *(
            when(col(column) == max_count, size)
            for size, column in reversed(SIZE_COLUMNS.items())
        )
    )


def promo_applies(
    temperature_col: str = "avg_tmpr_c", rules: Rules = DEFAULT_RULES
) -> Column:
    """Check whether the temperature exceeds the cold-drinks promotion threshold; false if it is null."""
    return coalesce(col(temperature_col) > rules.promo_temperature, lit(False))
